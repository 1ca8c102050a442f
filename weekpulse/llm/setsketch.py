"""SetSketch registers of sets of 64-bit hashes: small, mergeable summaries that keep similarity.

Each element sends out points in time as a Poisson process and throws each point
at a random register. A register keeps its earliest time, stored as a step on an
exponential scale and cut off at both ends. Two sets agree in a register about as
often as their Jaccard similarity says, and the registers of a union are the
register-wise maximum.
"""

from __future__ import annotations

import numpy as np

from weekpulse.llm.words import mix

REGISTERS = 288
BASE = 1.074
_SLOWEST = 12.0

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def sketch(hashes: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of uint8 registers per set; set k is ``hashes[bounds[k]:bounds[k + 1]]`` and is not empty.

    A point later than a set's slowest register cannot change it. So most elements
    stop after a few points, and a large set costs little more than its size.
    """
    sets = len(bounds) - 1
    earliest = np.full((sets, registers), np.inf)
    flat = earliest.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    state, time = hashes.copy(), np.zeros(len(hashes))
    latest = np.full(sets, np.inf)
    since = 0
    while len(state):
        state += _STRIDE
        draw = mix(state)
        waited = -np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        time += waited / registers
        register = ((mix(draw ^ _STRIDE) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(flat, owner * registers + register.astype(np.int64), time)
        since += len(state)
        if since * 4 >= len(latest) * registers or since > 1_000_000:
            since = 0
            open_sets = np.unique(owner)
            latest[open_sets] = earliest[open_sets].max(axis=1)
            live = time < latest[owner]
            state, time, owner = state[live], time[live], owner[live]
    steps = np.floor(np.log(_SLOWEST / earliest) / np.log(BASE))
    return np.clip(steps, 0, 255).astype(np.uint8)


def similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest Jaccard similarity of each pair of sketches, and its standard error.

    The likelihood covers jointly how many registers of one side are larger,
    smaller and equal, given the known set sizes.
    """
    m = left.shape[1]
    more = (left > right).sum(axis=1)[:, None]
    less = (left < right).sum(axis=1)[:, None]
    same = m - more - less
    u = (n_left / (n_left + n_right))[:, None]
    v = 1.0 - u
    grid = np.linspace(0.0, 1.0, 201)[None, :]
    top = np.minimum(u / v, v / u)
    j = grid * top

    def share(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0.0, 1.0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    up, down = share(u - v * j), share(v - u * j)
    score = more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1.0 - up - down, 1e-9))
    best = j[np.arange(len(j)), score.argmax(axis=1)]
    return best, np.sqrt(np.maximum(best * (1.0 - best), 1.0 / m) / m)
