"""A gated recurrent language model in numpy, with a class-factored softmax.

Documents are packed into lanes that run side by side.  A window of steps is
processed at a time and the state is carried to the next window, so that each
document is scored whole.  In training, gradients stop at the window's edge.

Word numbers: 0 is the end of a text, 1 to SIZE - 1 are frequent words, and
SIZE stands for all others, which form a class without words of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

CLASSES, CLASS_SIZE = 32, 32
SIZE = CLASSES * CLASS_SIZE
INPUT, HIDDEN = 16, 16
WINDOW = 32
LANES = 384
FULL = WINDOW * LANES
RATE, CLIP = 0.005, 1.0

SHAPES = {
    "embed": (SIZE + 1, INPUT), "wx": (INPUT, 3 * HIDDEN), "b": (3 * HIDDEN,), "u": (HIDDEN, 2 * HIDDEN), "un": (HIDDEN, HIDDEN),
    "wc": (HIDDEN, CLASSES + 1), "bc": (CLASSES + 1,), "ww": (CLASSES, HIDDEN, CLASS_SIZE), "bw": (CLASSES, CLASS_SIZE),
}


def first_weights(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights; biases start at the frequencies of words 0 to SIZE (0 for words that don't exist)."""
    random = np.random.default_rng(7)
    weights = {k: (random.normal(0, 0.1, s)).astype(np.float32) for k, s in SHAPES.items()}
    inside = counts[:SIZE].reshape(CLASSES, CLASS_SIZE).astype(np.float64)
    weights["bw"] = np.where(inside > 0, np.log(np.maximum(inside, 1)), -1e9).astype(np.float32)
    weights["bc"] = np.log(np.append(inside.sum(axis=1), counts[SIZE]) + 0.5).astype(np.float32)
    weights["bc"] -= weights["bc"].max()
    weights["b"][:] = 0
    return weights


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def shaped(values: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {k: np.array(v, np.float32).reshape(s) for (k, s), v in zip(SHAPES.items(), np.split(values, ends[:-1]))}


def _exponentials(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Softmax scores of each state, their exponentials, and the sums of those.

    States lie within -1 and 1, which bounds the scores: less the greatest
    possible one, no exponential overflows.  Only large weights need each row's own maximum.
    """
    reach = np.abs(weights).sum(axis=0)
    scores = states @ weights
    scores += bias - (bias + reach).max()
    if reach.max() > 40:
        scores -= scores.max(axis=1, keepdims=True)
    powers = np.exp(scores)
    return scores, powers, powers @ np.ones(powers.shape[1], np.float32)


def lanes(texts: list[np.ndarray], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of (input words, words to predict, text numbers), each steps x lanes.

    Texts are dealt to the shortest lane, longest first, over no more lanes than
    the longest text leaves busy.  A text's first input
    is the end of the one before.  Lanes that have ended drop out at the right.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    size = sum(len(t) + 1 for t in texts)
    width = max(1, min(width, len(texts), max(16, size // (len(texts[order[0]]) + 1))))
    loads = [(0, lane) for lane in range(width)]
    dealt: list[list[int]] = [[] for _ in range(width)]
    for k in order:
        load, lane = heapq.heappop(loads)
        dealt[lane].append(k)
        heapq.heappush(loads, (load + len(texts[k]) + 1, lane))
    loads.sort(reverse=True)
    longest = loads[0][0]
    words = np.zeros((width, longest + 1), np.int32)
    owner = np.full((width, longest), -1, np.int32)
    for row, (_, lane) in enumerate(loads):
        at = 0
        for k in dealt[lane]:
            words[row, at + 1:at + 1 + len(texts[k])] = texts[k]
            owner[row, at:at + len(texts[k]) + 1] = k
            at += len(texts[k]) + 1
    sizes = np.array([load for load, _ in loads])
    for t in range(0, longest, WINDOW):
        live = int((sizes > t).sum())
        yield words[:live, t:t + WINDOW][:, :longest - t].T, words[:live, t + 1:t + 1 + WINDOW].T, owner[:live, t:t + WINDOW].T


def _run(w: dict[str, np.ndarray], words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States after each step, and what the backward pass needs; all are steps x units x lanes."""
    steps, width = words.shape
    gates = np.matmul(w["wx"].T, w["embed"][words].transpose(0, 2, 1))
    gates += w["b"][:, None]
    keep = (words != 0).astype(np.float32)
    before, states = np.empty((steps, HIDDEN, width), np.float32), np.empty((steps, HIDDEN, width), np.float32)
    opened, fresh, inner = np.empty((steps, 2 * HIDDEN, width), np.float32), np.empty_like(states), np.empty_like(states)
    recurrent = np.concatenate((w["u"], w["un"]), axis=1).T.copy()
    begins = (words == 0).any(axis=1)
    for t in range(steps):
        if begins[t]:
            state = state * keep[t]
        before[t] = state
        carried = recurrent @ state
        rz, new = opened[t], fresh[t]
        np.add(gates[t, :2 * HIDDEN], carried[:2 * HIDDEN], out=rz)
        np.exp(np.negative(rz, out=rz), out=rz)
        rz += 1
        np.reciprocal(rz, out=rz)
        inner[t] = carried[2 * HIDDEN:]
        np.multiply(rz[:HIDDEN], inner[t], out=new)
        new += gates[t, 2 * HIDDEN:]
        np.tanh(new, out=new)
        state = np.subtract(state, new, out=states[t])
        state *= rz[HIDDEN:]
        state += new
    return states, before, opened, fresh, inner, keep


def _predict(w: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray, grads: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target word (of its class alone, for other words), and the states' gradient."""
    order = np.argsort((target // CLASS_SIZE).astype(np.int16), kind="stable")
    states, target = states[order], target[order]
    groups, rows = target // CLASS_SIZE, np.arange(len(target))
    scores, powers, sums = _exponentials(states, w["wc"], w["bc"])
    inside = scores[rows, groups] - np.log(sums)
    back = None
    if grads is not None:
        wrong = powers / sums[:, None]
        wrong[rows, groups] -= 1
        grads["wc"], grads["bc"] = states.T @ wrong, wrong.sum(axis=0)
        grads["ww"], grads["bw"] = np.zeros_like(w["ww"]), np.zeros_like(w["bw"])
        back = wrong @ w["wc"].T
    edges = np.searchsorted(groups, np.arange(CLASSES + 1))
    for c in range(CLASSES):
        mine = slice(edges[c], edges[c + 1])
        if edges[c] == edges[c + 1]:
            continue
        rows, place = np.arange(edges[c + 1] - edges[c]), target[mine] % CLASS_SIZE
        scores, powers, sums = _exponentials(states[mine], w["ww"][c], w["bw"][c])
        inside[mine] += scores[rows, place] - np.log(sums)
        if grads is not None:
            powers /= sums[:, None]
            powers[rows, place] -= 1
            grads["ww"][c], grads["bw"][c] = states[mine].T @ powers, powers.sum(axis=0)
            back[mine] += powers @ w["ww"][c].T
    found = np.empty(len(target))
    found[order] = inside
    if back is not None:
        unsorted = np.empty_like(back)
        unsorted[order] = back
        back = unsorted
    return found, back


def _by_word(states: np.ndarray) -> np.ndarray:
    """Steps x units x lanes as one row per word."""
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])


def score(w: dict[str, np.ndarray], texts: list[np.ndarray], width: int = 1024) -> np.ndarray:
    """Log10 probability of each text's words (other words: of being one), its end included."""
    total, state = np.zeros(len(texts)), None
    for words, target, owner in lanes(texts, width) if texts else ():
        state = np.zeros((HIDDEN, words.shape[1]), np.float32) if state is None else state[:, :words.shape[1]]
        states = _run(w, words, state)[0]
        state = states[-1]
        real = owner.ravel() >= 0
        found = _predict(w, _by_word(states)[real], target.ravel()[real], None)[0]
        total += np.bincount(owner.ravel()[real], found, len(texts))
    return total / np.log(10)


class Trainer:
    """Adam over truncated windows."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}
        self.steps = self.words = 0

    def learn(self, texts: list[np.ndarray], width: int = LANES) -> None:
        state = None
        for words, target, owner in lanes(texts, width) if texts else ():
            state = np.zeros((HIDDEN, words.shape[1]), np.float32) if state is None else state[:, :words.shape[1]]
            state = self._window(words, target, owner.ravel() >= 0, state)

    def _window(self, words: np.ndarray, target: np.ndarray, real: np.ndarray, state: np.ndarray) -> np.ndarray:
        w, grads = self.w, {}
        states, before, opened, fresh, inner, keep = _run(w, words, state)
        count = int(real.sum())
        back = np.zeros((len(real), HIDDEN), np.float32)
        back[real] = _predict(w, _by_word(states)[real], target.ravel()[real], grads)[1]
        back = np.ascontiguousarray(back.reshape(*words.shape, HIDDEN).transpose(0, 2, 1))
        r, z = opened[:, :HIDDEN], opened[:, HIDDEN:]
        to_fresh, to_reset, to_update = (1 - z) * (1 - fresh * fresh), inner * r * (1 - r), (before - fresh) * z * (1 - z)
        gates, candidate = np.empty((len(words), 3 * HIDDEN, words.shape[1]), np.float32), np.empty_like(states)
        later = np.zeros_like(state)
        for t in range(len(words) - 1, -1, -1):
            d = back[t]
            d += later
            dn = np.multiply(d, to_fresh[t], out=gates[t, 2 * HIDDEN:])
            np.multiply(dn, to_reset[t], out=gates[t, :HIDDEN])
            np.multiply(d, to_update[t], out=gates[t, HIDDEN:2 * HIDDEN])
            np.multiply(dn, r[t], out=candidate[t])
            later = w["u"] @ gates[t, :2 * HIDDEN]
            later += w["un"] @ candidate[t]
            later += d * z[t]
            later *= keep[t]
        by_lane = gates.transpose(0, 2, 1)
        grads |= {"u": np.matmul(before, by_lane[:, :, :2 * HIDDEN]).sum(axis=0), "un": np.matmul(before, candidate.transpose(0, 2, 1)).sum(axis=0),
                  "b": gates.sum(axis=(0, 2)), "wx": np.matmul(w["embed"][words].transpose(0, 2, 1), by_lane).sum(axis=0)}
        inputs = np.matmul(by_lane, w["wx"].T).reshape(-1, INPUT)
        order = np.argsort(words.ravel().astype(np.int16), kind="stable")
        seen, starts = np.unique(words.ravel()[order], return_index=True)
        grads["embed"] = np.zeros_like(w["embed"])
        grads["embed"][seen] = np.add.reduceat(inputs[order], starts)
        self.steps += 1
        self.words += count
        # Windows with few lanes left weigh less than full ones.
        size = np.sqrt(sum(float((g * g).sum()) for g in grads.values())) / FULL
        scale = min(1.0, CLIP / max(size, 1e-9)) / FULL
        for k, g in grads.items():
            g = g * np.float32(scale)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            w[k] -= RATE * (self.mean[k] / (1 - 0.9 ** self.steps)) / (np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-8)
        return states[-1]
