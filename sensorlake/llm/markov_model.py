"""A hidden Markov model over word symbols: expected counts, re-estimation, exact likelihood."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK = 256


@dataclass(frozen=True)
class MarkovModel:
    """``start`` and ``share`` by state, ``change`` (state by next state), ``emit`` (symbol by state)."""

    start: np.ndarray
    share: np.ndarray
    change: np.ndarray
    emit: np.ndarray


def _chunks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into chunks of equal length but for the last: start, length, and whether a chunk begins a text; longest first."""
    sizes = np.diff(bounds)
    count = -(-sizes // CHUNK)
    place = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(bounds[:-1], count) + place * CHUNK
    lengths = np.minimum(np.repeat(bounds[1:], count) - starts, CHUNK)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order], place[order] == 0


def log_likelihood(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each text, whose symbols lie between two bounds.

    The scaled forward recursion runs over all chunks at once, as one matrix from the
    states before a chunk to those after it; a text is the product of its chunks.
    """
    starts, lengths, first = _chunks(bounds)
    states = len(model.start)
    maps = np.broadcast_to(np.eye(states), (len(starts), states, states)).copy()
    scale = np.zeros(len(starts))
    for step in range(int(lengths.max(initial=0))):
        active = int(np.searchsorted(-lengths, -step))
        now = maps[:active].reshape(-1, states) @ model.change
        if step == 0:
            now = np.where(first[:active, None, None], model.start, now.reshape(-1, states, states))
        now = now.reshape(-1, states, states) * model.emit[symbols[starts[:active] + step]][:, None]
        top = now.max(axis=(1, 2))
        maps[:active] = now / top[:, None, None]
        scale[:active] += np.log(top)
    order = np.argsort(starts, kind="stable")
    result = np.zeros(len(bounds) - 1)
    text = np.searchsorted(bounds, starts[order], "right") - 1
    at, now = -1, model.start
    for k, own in zip(order, text, strict=True):
        if own != at:
            at, now = own, np.full(states, 1 / states)
        now = now @ maps[k]
        total = now.sum()
        now = now / total
        result[own] += np.log(total) + scale[k]
    return result


def expected_counts(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often, on average, texts start in each state, change states, and emit each symbol in each state (Baum-Welch).

    Chunks are taken as sequences of their own; those within a text start in the
    states' overall shares.
    """
    starts, lengths, first = _chunks(bounds)
    steps, states = int(lengths.max(initial=0)), len(model.start)
    begin, change = np.zeros(states), np.zeros((states, states))
    chances = np.zeros((len(symbols), states))
    emitted = model.emit[symbols]
    ends = [int(np.searchsorted(-lengths, -step)) for step in range(steps)]
    now = np.where(first[:, None], model.start, model.share)
    for step, active in enumerate(ends):
        at = starts[:active] + step
        now = (now[:active] @ model.change if step else now[:active]) * emitted[at]
        now /= now.sum(axis=1, keepdims=True)
        chances[at] = now
    after = np.ones((len(starts), states))
    for step in range(steps - 1, -1, -1):
        active = ends[step]
        at = starts[:active] + step
        later = ends[step + 1] if step + 1 < steps else 0
        if later:
            next_at = at[:later] + 1
            seen = emitted[next_at] * after[:later]
            total = ((chances[at[:later]] @ model.change) * seen).sum(axis=1, keepdims=True)
            change += (chances[at[:later]] / total).T @ seen * model.change
            after[:later] = seen @ model.change.T / total
        own = chances[at] * after[:active]
        chances[at] = own / own.sum(axis=1, keepdims=True)
        if step == 0:
            begin += chances[at[first[:active]]].sum(axis=0)
    emit = np.stack([np.bincount(symbols, chances[:, k], len(model.emit)) for k in range(states)], axis=1)
    return begin, change, emit


def estimated(begin: np.ndarray, change: np.ndarray, emit: np.ndarray, overall: np.ndarray, weight: float = 10.0) -> MarkovModel:
    """The model that fits expected counts, drawn towards the ``overall`` chances of symbols."""
    total = emit.sum(axis=0)
    share = (total + 1) / (total + 1).sum()
    return MarkovModel(
        (begin + share) / (begin + share).sum(), share,
        (change + share + np.eye(len(share))) / (change.sum(axis=1, keepdims=True) + 2),
        (emit + weight * overall[:, None]) / (total + weight),
    )


def first_model(together: np.ndarray, overall: np.ndarray, states: int) -> MarkovModel:
    """A model to start from: frequent words that occur in the same texts share a state.

    ``together[i, j]`` counts texts with words ``i`` and ``j``, which are the first symbols.
    """
    n = len(together)
    own = np.maximum(np.diag(together), 1)
    near = together / np.sqrt(own[:, None] * own)
    near = near - near.mean(axis=0) if n else near
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    centres = near[:1]
    while n and len(centres) < min(states, n):
        centres = np.concatenate((centres, near[[int((near @ centres.T).max(axis=1).argmin())]]))
    group = np.zeros(n, int)
    for _ in range(20 if n else 0):
        group = (near @ centres.T).argmax(axis=1)
        centres = np.stack([near[group == k].sum(axis=0) if (group == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    emit = np.repeat(overall[:, None], states, axis=1)
    emit[np.arange(n), group] *= 10
    change = np.full((states, states), 0.05 / max(1, states - 1)) if states > 1 else np.ones((1, 1))
    if states > 1:
        np.fill_diagonal(change, 0.95)
    even = np.full(states, 1 / states)
    return MarkovModel(even, even, change, emit / emit.sum(axis=0))
