"""SetSketch: small summaries of sets that show how much two sets overlap.

Every element draws one exponential value per register. A register keeps the minimum of
its values on an exponentially spaced scale (Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog", 2021). Sketches of parts merge into that of the union by the
larger register, and two registers agree about as often as the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 192
#: Base of the register scale. Near 1, agreement is as sharp as that of whole minima.
BASE = 1.001
#: Rate of the exponential values; keeps registers of sets of up to 1e9 elements above 0.
RATE = 20.0
HIGHEST = 2**16 - 1

_rng = np.random.default_rng(2021)
_FACTORS = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes."""
    lowest = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(elements), 512):
        drawn = elements[at:at + 512, None] * _FACTORS + _OFFSETS
        np.minimum(lowest, drawn.min(axis=0), out=lowest)
    uniform = (lowest.astype(np.float64) + 0.5) / 2.0**64
    smallest = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def log_likelihood(similarity: np.ndarray, size: int, sizes: np.ndarray,
                   higher: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Of a Jaccard similarity between one set and others, given how many of its registers
    are higher and lower than theirs; the rest are equal."""
    u = size / (size + sizes)
    v = 1 - u
    similarity = np.minimum(similarity, np.minimum(u / v, v / u) * (1 - 1e-9))

    def above(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    p_higher, p_lower = above(u - v * similarity), above(v - u * similarity)
    p_equal = np.maximum(1 - p_higher - p_lower, 1e-9)
    return (higher * np.log(p_higher) + lower * np.log(p_lower)
            + (REGISTERS - higher - lower) * np.log(p_equal))


#: Similarities that an estimate chooses from.
GRID = np.linspace(0.02, 0.98, 25)


def may_reach(threshold: float, registers: np.ndarray, size: int, others: np.ndarray,
              sizes: np.ndarray, deviations: float = 5.0) -> np.ndarray:
    """Which of ``others`` may be as similar to one set as ``threshold``: all but those whose
    most likely similarity is lower and beats the threshold by ``deviations`` of a normal
    error, that is by half their square in log-likelihood."""
    higher = (registers > others).sum(axis=1)
    lower = (registers < others).sum(axis=1)
    at = log_likelihood(np.float64(threshold), size, sizes, higher, lower)
    beaten = np.zeros(len(others), bool)
    for similarity in GRID[GRID < threshold]:
        beaten |= log_likelihood(similarity, size, sizes, higher, lower) > at + deviations**2 / 2
    return ~beaten
