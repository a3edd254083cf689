"""A bidirectional LSTM with CRF transitions over characters, in numpy.

Both directions run side by side as one batch.  All windows have one length.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: Printable ASCII characters have numbers of their own; 0 is padding, 1 a line end, 2 any other character.
SYMBOLS = 98


def symbols(text: str, length: int) -> np.ndarray:
    """Character numbers, padded to ``length``; digits count as one character, as do letters of either case."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, np.where((codes >= 48) & (codes <= 57), 48, codes))
    numbers = np.where((codes >= 32) & (codes < 127), codes - 29, np.where(codes == 10, 1, 2))
    return np.pad(numbers, (0, length - len(numbers)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    def __init__(self, labels: int, seed: int = 3):
        random = np.random.default_rng(seed)
        shapes = {"wx": (2, SYMBOLS, 4 * HIDDEN), "u": (2, HIDDEN, 4 * HIDDEN), "wo": (2 * HIDDEN, labels), "bo": (labels,), "trans": (labels, labels)}
        self.w = {k: random.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
        self.w["wx"][:, :, HIDDEN:2 * HIDDEN] += 1  # remember by default

    def _states(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Runs both directions; x is steps x windows."""
        both = np.stack([x, x[::-1]], axis=1)
        steps, width = x.shape
        h = c = np.zeros((2, width, HIDDEN), np.float32)
        kept = {k: np.empty((steps, 2, width, size), np.float32) for k, size in (("gates", 4 * HIDDEN), ("h0", HIDDEN), ("c0", HIDDEN), ("c", HIDDEN), ("h", HIDDEN))}
        side = np.arange(2)[:, None]
        for t in range(steps):
            kept["h0"][t], kept["c0"][t] = h, c
            gates = self.w["wx"][side, both[t]] + h @ self.w["u"]
            gates[..., :3 * HIDDEN] = _sigmoid(gates[..., :3 * HIDDEN])
            gates[..., 3 * HIDDEN:] = np.tanh(gates[..., 3 * HIDDEN:])
            i, f, o, g = np.split(gates, 4, axis=-1)
            c = f * c + i * g
            h = o * np.tanh(c)
            kept["gates"][t], kept["c"][t], kept["h"][t] = gates, c, h
        return kept | {"x": both, "out": np.concatenate([kept["h"][:, 0], kept["h"][::-1, 1]], axis=-1)}

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Label scores, steps x windows x labels."""
        return self._states(x)["out"] @ self.w["wo"] + self.w["bo"]

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best label sequence of each window (Viterbi), steps x windows."""
        best, back = emissions[0], []
        for e in emissions[1:]:
            paths = best[:, :, None] + self.w["trans"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + e
        labels = [best.argmax(axis=1)]
        for from_ in back[::-1]:
            labels.append(from_[np.arange(len(labels[-1])), labels[-1]])
        return np.array(labels[::-1])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of labels y, and its gradients."""
        kept = self._states(x)
        steps, width = x.shape
        emissions, trans = kept["out"] @ self.w["wo"] + self.w["bo"], self.w["trans"]
        ahead, behind = np.empty_like(emissions), np.zeros_like(emissions)
        ahead[0] = emissions[0]
        for t in range(1, steps):
            ahead[t] = emissions[t] + _log_sum(ahead[t - 1][:, :, None] + trans, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(trans + (emissions[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        wrong = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + trans + (emissions[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        grads = {"trans": pairs.sum(axis=(0, 1))}
        np.add.at(grads["trans"], (y[:-1], y[1:]), -1)
        at = np.ogrid[:steps, :width]
        gold = emissions[at[0], at[1], y].sum() + trans[y[:-1], y[1:]].sum()
        wrong[at[0], at[1], y] -= 1
        grads["wo"] = np.einsum("tbh,tbk->hk", kept["out"], wrong, optimize=True)
        grads["bo"] = wrong.sum(axis=(0, 1))
        out = wrong @ self.w["wo"].T
        direct = np.stack([out[..., :HIDDEN], out[::-1, :, HIDDEN:]], axis=1)
        dh = dc = np.zeros((2, width, HIDDEN), np.float32)
        back = np.empty_like(kept["gates"])
        for t in range(steps - 1, -1, -1):
            i, f, o, g = np.split(kept["gates"][t], 4, axis=-1)
            cell = np.tanh(kept["c"][t])
            dh = dh + direct[t]
            dc = dc + dh * o * (1 - cell * cell)
            back[t] = np.concatenate([dc * g * i * (1 - i), dc * kept["c0"][t] * f * (1 - f), dh * cell * o * (1 - o), dc * i * (1 - g * g)], axis=-1)
            dh, dc = back[t] @ self.w["u"].transpose(0, 2, 1), dc * f
        grads["u"] = np.einsum("tsbh,tsbg->shg", kept["h0"], back, optimize=True)
        grads["wx"] = np.zeros_like(self.w["wx"])
        for s in range(2):
            np.add.at(grads["wx"][s], kept["x"][:, s].ravel(), back[:, s].reshape(-1, 4 * HIDDEN))
        return float(total.sum() - gold) / width, {k: g / width for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Adam over windows x steps arrays; as many batches however few windows there are."""
        random, mean, square = np.random.default_rng(seed), {}, {}
        order = np.concatenate([random.permutation(len(x)) for _ in range(-(-steps * batch // len(x)))])
        for step in range(1, steps + 1):
            mine = order[(step - 1) * batch:step * batch]
            grads = self.gradients(x[mine].T, y[mine].T)[1]
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for name, g in grads.items():
                g = g * min(1.0, 5.0 / max(size, 1e-9))
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
                self.w[name] -= (rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
