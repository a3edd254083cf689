"""The recurrent model against a plain version that reads one word at a time, and its gradients against differences."""

import functools

import numpy as np
import pytest

from zonelake.llm import gru, language_model


def _weights(scale):
    random = np.random.default_rng(3)
    counts = np.zeros(gru.SIZE + 1)
    counts[:300], counts[gru.SIZE] = random.integers(1, 100, 300), 5000
    weights = gru.first_weights(counts)
    # Only the output weights grow: large recurrent ones would blow up the rounding of single precision.
    return {k: v * np.float32(scale if k in ("wc", "ww") else 1) for k, v in weights.items()}


def _texts():
    random = np.random.default_rng(4)
    sizes = (0, 1, 7, gru.WINDOW - 1, gru.WINDOW, 3 * gru.WINDOW + 5, 400)
    return [np.where(random.random(n) < 0.3, gru.SIZE, random.integers(1, 300, n)).astype(np.uint16) for n in sizes]


def _log_probability(scores, place):
    scores = scores.astype(np.float64)
    return scores[place] - scores.max() - np.log(np.exp(scores - scores.max()).sum())


def _plain_score(w, text):
    state, total, last = np.zeros(gru.HIDDEN), 0.0, 0
    for word in [*map(int, text), 0]:
        gates = w["embed"][last] @ w["wx"] + w["b"]
        opened = 1 / (1 + np.exp(-(gates[:2 * gru.HIDDEN] + state @ w["u"])))
        reset, update = np.split(opened, 2)
        fresh = np.tanh(gates[2 * gru.HIDDEN:] + reset * (state @ w["un"]))
        state = fresh + update * (state - fresh)
        group, place = divmod(word, gru.CLASS_SIZE)
        total += _log_probability(state @ w["wc"] + w["bc"], group)
        if group < gru.CLASSES:
            total += _log_probability(state @ w["ww"][group] + w["bw"][group], place)
        last = word
    return total / np.log(10)


@pytest.mark.parametrize("scale", [1, 60])
def test_scores_equal_a_plain_version(scale):
    weights, texts = _weights(scale), _texts()
    expected = [_plain_score(weights, t) for t in texts]
    assert np.allclose(gru.score(weights, texts, width=3), expected, rtol=2e-3)
    assert np.allclose(gru.score(weights, texts), expected, rtol=2e-3)


def test_gradients_equal_differences():
    weights, texts = _weights(1), [t for t in _texts() if len(t) < gru.WINDOW // 2]
    trainer = gru.Trainer(weights)
    trainer.learn(texts)
    assert trainer.steps == 1
    for name, mean in trainer.mean.items():
        at = np.unravel_index(np.abs(mean).argmax(), mean.shape)
        scores = []
        for step in (0.01, -0.01):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            scores.append(gru.score(moved, texts).sum() * np.log(10))
        # The first mean holds a tenth of the gradient, which is divided by the words of a full window.
        assert -(scores[0] - scores[1]) / 0.02 == pytest.approx(mean[at] * 10 * gru.FULL, rel=0.02, abs=1e-3)


def test_base_scores_do_not_depend_on_the_shared_counts(spark, monkeypatch):
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in random.geometric(0.1, n)) for n in random.integers(0, 60, 40)]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7]), (None, None)], "doc_id long, text string")

    def base_scores():
        rows = language_model.score_documents(docs).select("doc_id", "n_tokens", "n_known", "base_score").collect()
        return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows)

    all_shared = base_scores()
    monkeypatch.setattr(language_model, "frequent_words", functools.partial(language_model.frequent_words, most=5))
    assert base_scores() == all_shared and len(all_shared) == 42
