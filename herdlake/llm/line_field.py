"""A two-state linear-chain conditional random field over the lines of many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


#: Lines of a long text that are handled one after another; its stretches advance together.
STRETCH_LINES = 1024


class LineField(NamedTuple):
    """Weights of the line features for state 1 (good) over 0, and of each pair of neighbouring states."""

    weights: np.ndarray
    links: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def potential(self, x: np.ndarray) -> np.ndarray:
        """How much each line's features speak for good."""
        return _design(x, self) @ self.weights

    def marginals(self, potential: np.ndarray, texts: np.ndarray, stretch: int = STRETCH_LINES) -> np.ndarray:
        """The probability that each line is good; ``texts`` holds each line's text, in order.

        Long texts are cut into stretches.  The sums over all ways through a stretch carry what lies before
        and after it to its neighbours, so the result is that of the whole text.
        """
        number = np.arange(len(texts)) - np.searchsorted(texts, texts)
        begins = np.flatnonzero(number % stretch == 0)
        goes_on, part = number[begins] > 0, np.cumsum(number % stretch == 0) - 1
        enter, leave = np.zeros((len(begins), 2)), np.zeros((len(begins), 2))
        if goes_on.any():
            emit, size = np.column_stack((-potential / 2, potential / 2)), np.diff(np.append(begins, len(texts)))
            ways = np.where(goes_on[:, None, None], self.links, 0) + emit[begins][:, None, :]
            for step in range(1, stretch):
                on = np.flatnonzero(size > step)
                ways[on] = np.logaddexp.reduce(ways[on][:, :, :, None] + self.links, axis=2) + emit[begins[on] + step][:, None, :]
            state = np.zeros(2)
            for s in range(1, len(begins)):
                # Without a line before it, a stretch's ways are the same from both states.
                state = np.logaddexp.reduce(state[:, None] + ways[s - 1], axis=0) if goes_on[s - 1] else ways[s - 1][0]
                state = state - state.max()
                enter[s] = np.logaddexp.reduce(state[:, None] + self.links, axis=0) if goes_on[s] else 0
            for s in range(len(begins) - 1, 0, -1):
                if goes_on[s]:
                    leave[s - 1] = np.logaddexp.reduce(ways[s] + leave[s], axis=1)
                    leave[s - 1] -= leave[s - 1].max()
        return _forward_backward(potential, self.links, part, enter, leave)[0]


def _design(x: np.ndarray, field: LineField) -> np.ndarray:
    return np.column_stack(((x - field.mean) / field.scale, np.ones(len(x))))


def _forward_backward(potential: np.ndarray, links: np.ndarray, texts: np.ndarray, enter: np.ndarray | None = None,
                      leave: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of state 1 for each line, and the expected count of each pair of neighbouring states.

    All texts advance together: step t handles the t-th line of every text that has one.  ``enter`` and
    ``leave`` are what lies before and after each text adds to the states of its first and last line.
    """
    n = len(potential)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    begins = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
    lengths = np.diff(np.append(begins, n))
    order = np.argsort(-lengths, kind="stable")
    lasts, begins = (begins + lengths - 1)[order], begins[order]
    active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    emit = np.column_stack((-potential / 2, potential / 2))
    forth, back, pairs = np.empty((n, 2)), np.zeros((n, 2)), np.zeros((2, 2))
    if leave is not None:
        back[lasts] = leave[order]
    for t, count in enumerate(active):
        at = begins[:count] + t
        forth[at] = emit[at] + (np.logaddexp.reduce(forth[at - 1][:, :, None] + links, axis=1) if t else 0 if enter is None else enter[order])
    for t in range(len(active) - 1, 0, -1):
        at = begins[: active[t]] + t
        ahead = links + (emit[at] + back[at])[:, None, :]
        back[at - 1] = np.logaddexp.reduce(ahead, axis=2)
        joint = forth[at - 1][:, :, None] + ahead
        pairs += np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]).sum(axis=0)
    both = forth + back
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), pairs


def fit(x: np.ndarray, texts: np.ndarray, good: np.ndarray, steps: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> LineField:
    """Maximise the likelihood of the lines' states, by Adam; every text weighs the same.

    ``good`` is the state of each line.  The penalty keeps the links finite where no text changes state.
    """
    field = LineField(np.zeros(x.shape[1] + 1), np.zeros((2, 2)), x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6))
    design, y = _design(x, field), good.astype(float)
    inner = np.flatnonzero(texts[1:] == texts[:-1])
    seen = np.bincount(2 * good[inner].astype(int) + good[inner + 1].astype(int), minlength=4).reshape(2, 2)
    theta, m, v = np.zeros(design.shape[1] + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        marginal, pairs = _forward_backward(design @ theta[:-4], theta[-4:].reshape(2, 2), texts)
        slope = np.concatenate((design.T @ (y - marginal), (seen - pairs).ravel())) / len(y) - ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return field._replace(weights=theta[:-4], links=theta[-4:].reshape(2, 2))
