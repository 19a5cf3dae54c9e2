"""Token ids of Arrow text columns with the ``tokenizers`` library, each distinct piece of text encoded once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellstats.llm.text_arrays import ranges, span_hashes, text_blocks

KNOWN_PIECES = 1_000_000  # pieces an encoder remembers before it starts anew

_BYTE = np.arange(256)
_SOLID = (_BYTE > 32) & (_BYTE < 127)
_ALNUM = np.isin(_BYTE, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_MARK = _SOLID & ~_ALNUM & (_BYTE != ord("'"))

# Byte-level vocabularies write each byte as a printable character: itself, or from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHARACTERS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class Encoder:
    """Encodes with a byte-level BPE tokenizer file, as ``encode(text, add_special_tokens=False)`` does.

    Texts are cut where the tokenizer always starts a new piece: before a space next to a visible
    ASCII character, and before an ASCII mark after a letter or digit.  So a piece's ids don't
    depend on what stands around it, and a word that recurs is encoded once.  Take encoders from
    ``encoder``, so that a worker process builds one and keeps what it knows from task to task.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, offsets) of runs of rows; null and empty texts have no ids."""
        for row, data, offsets in text_blocks(column):
            pieces, bounds = self._pieces(data, offsets)
            ends = np.append(pieces[1:], len(data))
            distinct, first, codes = np.unique(span_hashes(data, pieces, ends, lower=False), return_index=True, return_inverse=True)
            starts, lengths = self._ids(distinct, data, pieces[first], ends[first])
            lengths = lengths[codes]
            ids = self.pool[ranges(starts[codes], lengths)]
            yield row, ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(data) + 1, bool)
        solid = np.append(_SOLID[data], False)
        solid_next = solid[1:].copy()
        solid_next[offsets[1:][offsets[1:] > 0] - 1] = False
        cut[1:-1] = ((data[1:] == 32) & (solid[:-2] | solid_next[1:])) | (_MARK[data[1:]] & _ALNUM[data[:-1]])
        raw = data.tobytes()
        for special in self.specials:  # a text that spells out a special token is one piece
            at = raw.find(special)
            while at >= 0:
                doc = np.searchsorted(offsets, at, "right")
                cut[offsets[doc - 1]:offsets[doc]] = False
                at = raw.find(special, int(offsets[doc]))
        cut[offsets] = True
        cut[-1] = False
        pieces = np.flatnonzero(cut)
        return pieces, np.searchsorted(pieces, offsets)

    def _ids(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the pool each distinct piece's ids are; encodes those not yet known."""
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            ids = self._encode([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = len(self.pool) + np.cumsum(lengths) - lengths
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))])
            order = np.argsort(distinct[new])
            place = np.searchsorted(self.hashes, distinct[new][order])
            self.hashes = np.insert(self.hashes, place, distinct[new][order])
            self.starts, self.lengths = np.insert(self.starts, place, begin[order]), np.insert(self.lengths, place, lengths[order])
            at = np.searchsorted(self.hashes, distinct)
        return self.starts[at], self.lengths[at]

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        out, rest, tokenize = [], [], self.tokenizer.model.tokenize
        for k, piece in enumerate(pieces):
            text = piece.decode()
            if (text[1:] if text[0] == " " else text).isalpha() and max(text) < "ɐ":  # one word: nothing left to split
                out.append([t.id for t in tokenize(piece.decode("latin-1").translate(_CHARACTERS))])
            else:
                out.append([])
                rest.append((k, text))
        for (k, _), e in zip(rest, self.tokenizer.encode_batch_fast([t for _, t in rest], add_special_tokens=False)):
            out[k] = e.ids
        return out


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker process's encoder."""
    return Encoder(path)
