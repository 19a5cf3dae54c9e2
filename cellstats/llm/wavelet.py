"""A wavelet matrix: a token sequence as bit planes that answer access, count and locate."""

from __future__ import annotations

import numpy as np

_MAGIC = b"WAVEMAT1"
_BLOCK = 512  # bits per entry of the rank directory


def _stored(ids: np.ndarray) -> np.dtype:
    return np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32


def pack(ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """The file of a run of documents: ``ids`` of all, ``doc_ids`` and ``starts`` (one more than documents).

    Layout, little-endian 64-bit words: magic, tokens, documents, planes; zeros per plane;
    document ids; starts; then per plane its bits and the ones before each 512-bit block.
    Planes go from the highest bit to the lowest; each one orders the sequence for the next,
    zeros before ones.
    """
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    current, zeros, planes = ids.astype(_stored(ids)), [], []
    for k in reversed(range(bits)):
        one = (current >> k & 1).astype(bool)
        packed = np.packbits(one, bitorder="little")
        packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
        ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.int64)
        planes += [packed.tobytes(), (np.cumsum(ones) - ones).astype("<i8").tobytes()]
        current = np.concatenate([current[~one], current[one]])
        zeros.append(len(one) - int(ones.sum()))
    head = np.concatenate([[len(ids), len(doc_ids), bits], zeros, doc_ids, starts]).astype("<i8")
    return b"".join([_MAGIC, head.tobytes(), *planes])


class WaveletMatrix:
    """Reads what ``pack`` wrote."""

    def __init__(self, raw: bytes):
        if raw[:8] != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        self.size, docs, self.bits = np.frombuffer(raw, "<i8", 3, 8).tolist()
        at = 32
        self.zeros = np.frombuffer(raw, "<i8", self.bits, at).tolist()
        at += 8 * self.bits
        self.doc_ids = np.frombuffer(raw, "<i8", docs, at)
        self.starts = np.frombuffer(raw, "<i8", docs + 1, at + 8 * docs)
        at += 16 * docs + 8
        blocks = -(-self.size // _BLOCK)
        self.planes, self.before = [], []
        for _ in range(self.bits):
            self.planes.append(np.frombuffer(raw, np.uint8, blocks * _BLOCK // 8, at))
            self.before.append(np.frombuffer(raw, "<i8", blocks, at + blocks * _BLOCK // 8))
            at += blocks * (_BLOCK // 8 + 8)

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, rest = divmod(i, _BLOCK)
        if not rest:
            return int(self.before[plane][block]) if block < len(self.before[plane]) else self.size - self.zeros[plane]
        bits = np.unpackbits(self.planes[plane][block * _BLOCK // 8:(i + 7) // 8], count=rest, bitorder="little")
        return int(self.before[plane][block]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        token = 0
        for p in range(self.bits):
            one = int(self.planes[p][i >> 3]) >> (i & 7) & 1
            token = token << 1 | one
            i = self.zeros[p] + self._ones(p, i) if one else i - self._ones(p, i)
        return token

    def _span(self, token: int, i: int) -> tuple[int, int]:
        start = 0
        for p in range(self.bits):
            if token >> (self.bits - 1 - p) & 1:
                start, i = self.zeros[p] + self._ones(p, start), self.zeros[p] + self._ones(p, i)
            else:
                start, i = start - self._ones(p, start), i - self._ones(p, i)
        return start, i

    def count(self, token: int, i: int | None = None) -> int:
        """How often a token occurs among the first ``i`` places."""
        if token < 0 or token >> self.bits:
            return 0
        start, end = self._span(token, self.size if i is None else i)
        return end - start

    def locate(self, token: int, k: int) -> int:
        """The place of a token's occurrence number ``k`` (from 0)."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        low, high = 0, self.size
        while high - low > 1:  # the last prefix that holds at most k of them
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(token, middle) <= k else (low, middle)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.bits <= 16 else np.uint32
        current = np.zeros(self.size, kind)
        for p in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[p], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(current)
            above[~one] = current[:self.zeros[p]]
            above[one] = current[self.zeros[p]:] | kind(1 << (self.bits - 1 - p))
            current = above
        return current
