"""Wavelet matrix: a token sequence as one bit-plane per bit of its ids.

Plane by plane from the highest bit, tokens with a 0 move before those with a 1, in
order. The planes take no more room than the packed ids, yet answer what stands at a
place, how often a token occurs before it, and where its k-th occurrence is, without
decoding the rest (Claude, Navarro and Ordonez, "The Wavelet Matrix", 2015).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np


class WaveletMatrix:
    """``planes`` holds one packed bit row for each bit, highest first, of ``size`` tokens."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def encode(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(bits)):
            ones = (tokens >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            tokens = np.concatenate([tokens.take(np.flatnonzero(~ones)), tokens.take(np.flatnonzero(ones))])
        return cls(planes, len(tokens))

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        tokens = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            zeros = np.flatnonzero(~ones)
            before = np.empty_like(tokens)
            before[zeros] = tokens[:len(zeros)]
            before[np.flatnonzero(ones)] = tokens[len(zeros):] | tokens.dtype.type(1 << bit)
            tokens = before
        return tokens

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes, size: int, bits: int) -> WaveletMatrix:
        return cls(list(np.frombuffer(data, np.uint8).reshape(bits, -1)), size)

    @cached_property
    def _ones_before(self) -> list[np.ndarray]:
        """For each plane, the ones before each of its bytes, and in all of it."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        byte, rest = divmod(end, 8)
        part = int(self.planes[level][byte]) & ((1 << rest) - 1) if rest else 0
        return int(self._ones_before[level][byte]) + part.bit_count()

    def access(self, at: int) -> int:
        """The token at place ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            one = self._ones(level, at + 1) - ones
            token = token << 1 | one
            at = self.size - self._ones(level, self.size) + ones if one else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - self._ones(level, self.size)
                start, end = zeros + self._ones(level, start), zeros + self._ones(level, end)
            else:
                start, end = start - self._ones(level, start), end - self._ones(level, end)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token, before place ``end`` if given."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """The place of the token's occurrence number ``k``, from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            want = at - (self.size - self._ones(level, self.size)) if one else at
            low, high = 0, self.size - 1  # the smallest place with ``want`` such bits before it that has one itself
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > want:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at
