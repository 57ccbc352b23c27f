"""The recurrent model against differences of its own likelihood, and word by word."""

import numpy as np

from transitlens.llm import gru

END = 0


def model(words=150, rare=5.0):
    p = gru.initial(np.arange(words, 0, -1).astype(float), rare)
    rng = np.random.default_rng(4)
    return {k: (v + rng.standard_normal(v.shape) * 0.1).astype(np.float64) for k, v in p.items()}


def by_word(p, text):
    """The log-probability of a text, one word after the other."""
    size, rare, state, total = p["word"].shape[2], len(p["input"]) - 1, np.zeros((1, gru.HIDDEN)), 0.0
    part = lambda logits, at: logits[at] - np.log(np.exp(logits).sum())
    for word in text:
        of = p["class"].shape[1] - 1 if word == rare else word // size
        total += part((state @ p["class"] + p["class_bias"])[0], of)
        if word != rare:
            total += part((state @ p["word"][of] + p["word_bias"][of])[0], word % size)
        state = gru.step(p, state, np.array([word]))[0]
    return total


def test_gradient_equals_differences():
    p, rng = model(), np.random.default_rng(5)
    inputs, targets = rng.integers(0, 151, (6, 40)), rng.integers(0, 151, (6, 40))
    inputs[2, :5], targets[-1, -3:] = END, -1
    likelihood = lambda: gru.gradients(p, np.zeros((40, gru.HIDDEN)), inputs, targets, END, {k: np.zeros_like(v) for k, v in p.items()})[1]
    gradient = {k: np.zeros_like(v) for k, v in p.items()}
    gru.gradients(p, np.zeros((40, gru.HIDDEN)), inputs, targets, END, gradient)
    for name, values in p.items():
        for at in rng.choice(values.size, min(12, values.size), replace=False):
            place = np.unravel_index(at, values.shape)
            before = values[place]
            values[place] = before + 1e-3
            up = likelihood()
            values[place] = before - 1e-3
            down = likelihood()
            values[place] = before
            assert abs((down - up) / 2e-3 - gradient[name][place]) < 2e-3 * max(1, abs(gradient[name][place])), (name, place)


def test_score_equals_word_by_word():
    p, rng = model(), np.random.default_rng(6)
    texts = [rng.integers(0, 151, n) for n in (1, 7, 300, 40, 40)]
    np.testing.assert_allclose(gru.score(p, texts), [by_word(p, t) for t in texts], rtol=1e-4)


def test_training_uses_every_word():
    """Even a stream of one word, and the last words of a long one, change the model."""
    for stream in (np.array([3]), np.append(np.ones(4_999, np.int64), 140)):
        p = gru.initial(np.ones(150), 0.0)
        before = p["word_bias"].copy()
        gru.train(p, stream, END)
        size = p["word"].shape[2]
        assert p["word_bias"][stream[-1] // size, stream[-1] % size] > before[stream[-1] // size, stream[-1] % size]


def test_scores_do_not_depend_on_neighbours():
    """Texts that are read side by side, in any number, are scored as they are alone; large weights do not overflow."""
    p, rng = model(), np.random.default_rng(7)
    p["word_bias"] = p["word_bias"] + 200
    texts = [rng.integers(0, 151, n) for n in rng.integers(1, 30, gru.SCORED + 50)]
    together = gru.score(p, texts)
    np.testing.assert_allclose(together[::97], [by_word(p, t) for t in texts[::97]], rtol=1e-4)
