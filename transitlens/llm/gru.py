"""A small gated recurrent language model in numpy, with a class-factored output.

Words are numbered from 0, in classes of consecutive numbers; the number after
the last stands for all rare words and is a class of its own.  The chance of a
word is that of its class times its chance within the class.  There are about
as many classes as words in one, so a word's cost grows with the square root of
the vocabulary.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

HIDDEN, CLASS = 16, 64
#: Steps of truncated backpropagation, and texts that are read side by side.
STEPS, LANES = 32, 256
#: Texts that are scored side by side: few enough for their states to stay in a core's cache.
SCORED = 1_024
RATE = 0.2
#: States whose outputs are computed at a time.
AT_ONCE = 1 << 13


def initial(counts: np.ndarray, rare: float) -> dict[str, np.ndarray]:
    """Parameters for words with the given counts; before training, the model gives each word its frequency."""
    words = len(counts)
    size = max(CLASS, isqrt(words))
    classes = -(-words // size)
    random = np.random.default_rng(1)
    small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    padded = np.full(classes * size, 1e-6)
    padded[:words] = counts + 0.5
    mass = np.append(padded.reshape(classes, size).sum(axis=1), rare + 0.5)
    return {
        "input": small(words + 1, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN), "class": small(HIDDEN, classes + 1) * 0, "class_bias": np.log(mass / mass.sum()).astype(np.float32),
        "word": small(classes, HIDDEN, size) * 0, "word_bias": np.log(padded.reshape(classes, size)).astype(np.float32),
    }


def _thirds(gates: np.ndarray) -> np.ndarray:
    """The columns of both gates and the new state as matrices of their own."""
    return gates.reshape(len(gates), 3, HIDDEN).swapaxes(0, 1)


def step(p: dict[str, np.ndarray], state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The states after reading one more word each, and what backpropagation needs."""
    x, s = np.ascontiguousarray(_thirds(p["input"].take(words, axis=0))), state @ _thirds(p["state"])
    gates, new, own = x[:2], x[2], s[2]
    gates += s[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    keep, reset = gates
    new += reset * own
    np.tanh(new, out=new)
    after = new - state
    after *= keep
    after += state
    return after, keep, reset, own, new


def _chances(logits: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns ``logits`` into chances that are not yet divided by their sum; returns the logarithm of each row's chance ``at`` its word, and the sums."""
    if len(logits) and (logits.max() > 80 or logits.min() < -80):  # others have exponentials that a float32 can hold
        logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    return np.log(logits[np.arange(len(at)), at] / total + 1e-30), total


def output(p: dict[str, np.ndarray], states: np.ndarray, words: np.ndarray, gradient: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each word after its state; with ``gradient``, adds to it and returns the states' gradient.

    States are put in the order of their words' classes, so each class is one
    matrix product.  Gradients need the chances less 1 at the word itself; the
    division by their sum is left to the states, which are much narrower.
    """
    size, rare = p["word"].shape[2], p["class"].shape[1] - 1
    classes = np.where(words == len(p["input"]) - 1, rare, words // size)
    order = np.argsort(classes.astype(np.min_scalar_type(rare)), kind="stable")  # small numbers sort faster; rare words come last
    states, classes = states.take(order, axis=0), classes[order]
    logits = states @ p["class"]
    logits += p["class_bias"]
    found, total = _chances(logits, classes)
    if gradient is not None:
        logits[np.arange(len(words)), classes] -= total
        gradient["class"] += (states / total[:, None]).T @ logits
        gradient["class_bias"] += (1 / total) @ logits
        back = logits @ p["class"].T
        back /= total[:, None]

    ends = np.searchsorted(classes, np.arange(rare), "right").tolist()
    parts = [(c, start, end) for c, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]
    own = slice(0, ends[-1] if ends else 0)
    logits, word = np.empty((own.stop, size), states.dtype), words[order[own]] % size
    for c, start, end in parts:
        part = logits[start:end]
        np.matmul(states[start:end], p["word"][c], out=part)
        part += p["word_bias"][c]
    in_class, total = _chances(logits, word)
    found[own] += in_class
    logs = np.empty_like(found)
    logs[order] = found
    if gradient is None:
        return logs, None
    logits[np.arange(len(word)), word] -= total
    share = 1 / total
    scaled, of_words = states[own] * share[:, None], np.empty((len(word), HIDDEN), states.dtype)
    for c, start, end in parts:
        part = logits[start:end]
        gradient["word"][c] += scaled[start:end].T @ part
        gradient["word_bias"][c] += share[start:end] @ part
        np.matmul(part, p["word"][c].T, out=of_words[start:end])
    back[own] += of_words * share[:, None]
    unsorted = np.empty_like(back)
    unsorted[order] = back
    return logs, unsorted


def gradients(p: dict[str, np.ndarray], state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, end: int, gradient: dict[str, np.ndarray]) -> tuple[np.ndarray, float]:
    """Add the gradient of one window (steps by texts) to ``gradient``; returns the state after it and the log-probability of its targets.

    The state starts anew after each ``end``.  Targets below 0 only fill up the window.
    """
    past, states = [], [state]
    fresh = (inputs != end).astype(state.dtype)[..., None]
    for words, goes_on in zip(inputs, fresh):
        after, *rest = step(p, state, words)
        past.append(rest)
        after *= goes_on
        state = after
        states.append(state)
    states = np.stack(states)
    flat = targets.reshape(-1)
    if flat.min() >= 0:
        logs, back = output(p, states[1:].reshape(-1, HIDDEN), flat, gradient)
    else:
        real, back = np.flatnonzero(flat >= 0), np.zeros((len(flat), HIDDEN), state.dtype)
        logs, back[real] = output(p, states[1:].reshape(-1, HIDDEN)[real], flat[real], gradient)
    back = back.reshape(*inputs.shape, HIDDEN)

    # All that does not depend on later steps is computed for the whole window.
    before, (keep, reset, own, new) = states[:-1], map(np.stack, zip(*past))
    stays = 1 - keep
    of_keep, of_new, of_reset = (new - before) * keep * stays * fresh, keep * (1 - new * new) * fresh, own * reset * (1 - reset)
    stays *= fresh
    carried, of_new_state, of_states, weights = np.zeros_like(state), np.empty_like(keep), np.empty((3, *keep.shape), state.dtype), np.ascontiguousarray(_thirds(p["state"]).swapaxes(1, 2))
    for t in range(len(inputs) - 1, -1, -1):
        d, d_new, now = back[t] + carried, of_new_state[t], of_states[:, t]
        np.multiply(d, of_new[t], out=d_new)
        np.multiply(d, of_keep[t], out=now[0])
        np.multiply(d_new, of_reset[t], out=now[1])
        np.multiply(d_new, reset[t], out=now[2])
        d *= stays[t]
        for part in now @ weights:
            d += part
        carried = d
    flat_before = before.reshape(-1, HIDDEN).T
    gradient["state"] += np.hstack([flat_before @ part.reshape(-1, HIDDEN) for part in of_states])
    words = inputs.reshape(-1)
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.diff(words, prepend=-1))
    of_inputs = np.hstack([part.reshape(-1, HIDDEN).take(order, axis=0) for part in (*of_states[:2], of_new_state)])
    gradient["input"][words[first]] += np.add.reduceat(of_inputs, first)
    return state, float(logs.sum())


def train(p: dict[str, np.ndarray], stream: np.ndarray, end: int) -> None:
    """Train on one long sequence of words, all of them, by truncated backpropagation; the state starts anew after each ``end``."""
    lanes = max(1, min(LANES, len(stream) // (STEPS * 100)))
    length = -(-len(stream) // lanes)
    fill = lanes * length - len(stream)
    inputs = np.concatenate([[end], stream[:-1], np.full(fill, end)]).reshape(lanes, length).T
    targets = np.concatenate([stream, np.full(fill, -1)]).reshape(lanes, length).T
    seen = {k: np.full_like(v, 1e-2) for k, v in p.items()}
    gradient = {k: np.zeros_like(v) for k, v in p.items()}
    state = np.zeros((lanes, HIDDEN), np.float32)
    for at in range(0, length, STEPS):
        window = np.ascontiguousarray(inputs[at : at + STEPS])
        state, _ = gradients(p, state, window, np.ascontiguousarray(targets[at : at + STEPS]), end, gradient)
        for k, g in gradient.items():
            rows = np.flatnonzero(np.bincount(window.reshape(-1))) if k == "input" else slice(None)  # other words have no gradient as inputs
            own = g[rows] / np.float32(lanes)
            change = own * np.float32(RATE)
            own *= own
            seen[k][rows] += own
            change /= np.sqrt(seen[k][rows])
            p[k][rows] -= change
            g[rows] = 0


def score(p: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole text; its state is carried on to its last word.

    Texts of similar length are read side by side.
    """
    totals = np.zeros(len(texts))
    order = np.array(sorted(range(len(texts)), key=lambda i: -len(texts[i])), np.int64)
    held, states, words, of = 0, [], [], []

    def settle() -> None:
        logs, _ = output(p, np.concatenate(states), np.concatenate(words))
        totals[:] += np.bincount(np.concatenate(of), logs, len(texts))

    for start in range(0, len(order), SCORED):
        own = order[start : start + SCORED]
        lengths = np.array([len(texts[i]) for i in own], np.int64)
        flat, starts = np.concatenate([texts[i] for i in own]), np.cumsum(lengths) - lengths
        active_at = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()  # how many texts are longer than each step
        state = np.zeros((len(own), HIDDEN), np.float32)
        for t, active in enumerate(active_at):
            now = flat[starts[:active] + t]
            if t:
                state = step(p, state[:active], before[:active])[0]
            states.append(state[:active])
            words.append(now)
            of.append(own[:active])
            before, held = now, held + active
            if held >= AT_ONCE:
                settle()
                held, states, words, of = 0, [], [], []
    if held:
        settle()
    return totals
