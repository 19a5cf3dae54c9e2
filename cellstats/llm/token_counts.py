"""Token counts under a unigram model, each distinct word of a task segmented once.

The vocabulary's pieces form a trie.  All places of many words are walked down it together, one
letter a step, which finds every piece that starts anywhere in them.  The best segmentations then
grow from the words' first letters to their last, again in all words at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.llm import text_arrays

KNOWN_WORDS = 2_000_000  # words whose counts a task remembers before it starts anew
LETTERS = 1 << 16  # letters of words segmented at once; a longer word is handled alone

_LETTER_BITS = 21  # of a code point
_END = (1 << _LETTER_BITS) - 1  # stands after each word; no letter has this code


class UnigramModel:
    """Piece probabilities from a vocabulary that lists pieces by rank.

    A vocabulary without frequencies has only its order, so the piece of rank r gets a
    probability in proportion to 1 / (r + 1).  A character that no piece covers is written as its UTF-8 bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        nodes = {"": 0}
        for piece in plain:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.steps = pd.Index([nodes[x[:-1]] << _LETTER_BITS | ord(x[-1]) for x in nodes if x], dtype=np.int64)  # to node 1, 2, ...
        self.scores = np.full(len(nodes), -np.inf)
        self.scores[[nodes[piece] for piece in plain]] = [-math.log(rank + 1) for rank in range(len(plain))]
        self.byte = -math.log(len(plain) + 1) - 10

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens in the best segmentation of each word with the mark for its space; of equal scores the one with fewer tokens."""
        ends = np.cumsum([len(word) + 2 for word in words], dtype=np.int64)
        parts, start = [np.zeros(0, np.int64)], 0
        while start < len(words):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + LETTERS, "right")))
            parts.append(self._counts(words[start:end]))
            start = end
        return np.concatenate(parts)

    def _counts(self, words: list[str]) -> np.ndarray:
        letters = np.frombuffer("".join(f"▁{word} " for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(sizes) - 1
        letters[ends] = _END
        place = np.arange(len(letters)) - np.repeat(ends + 1 - sizes, sizes)  # within the word
        starts, targets, scores, tokens = self._pieces(letters)
        order = np.argsort(place[starts].astype(np.min_scalar_type(int(sizes.max()))), kind="stable")
        starts, targets, scores, tokens = starts[order], targets[order], scores[order], tokens[order]
        best, least = np.where(place == 0, 0.0, -np.inf), np.zeros(len(letters), np.int64)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(place[starts]))]).tolist()
        for a, b in zip(bounds, bounds[1:]):  # pieces that start at one place of their words all end at different letters
            start, target = starts[a:b], targets[a:b]
            score, n = best[start] + scores[a:b], least[start] + tokens[a:b]
            known = best[target]
            better = (score > known) | ((score == known) & (n < least[target]))
            target = target[better]
            best[target], least[target] = score[better], n[better]
        return least[ends]

    def _pieces(self, letters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, score and tokens of every piece within a word, and of the bytes of each letter that is no piece."""
        starts = np.flatnonzero(letters != _END)
        at, node, found = starts, np.zeros(len(starts), np.int64), []
        while len(at):
            node = self.steps.get_indexer(node << _LETTER_BITS | letters[at]) + 1
            score = self.scores[node]
            whole = score > -np.inf
            if not found:
                plain = starts[~whole]
                code = letters[plain]
                size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                found.append((plain, plain + 1, size * self.byte, size))
            found.append((starts[whole], at[whole] + 1, score[whole], np.ones(np.count_nonzero(whole), np.int64)))
            live = node > 0
            starts, at, node = starts[live], at[live] + 1, node[live]
        return tuple(np.concatenate(x) for x in zip(*found))


def token_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """Per row: ``id_col``, n_words and n_tokens of the whole text; null and empty texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = UnigramModel(vocabulary)
        known, tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for _, data, offsets in text_arrays.text_blocks(batch.column(1)):
                starts, ends, bounds = text_arrays.words(data, offsets)
                codes, distinct = pd.factorize(text_arrays.span_hashes(data, starts, ends, lower=False))
                first = np.empty(len(distinct), np.int64)
                first[codes[::-1]] = np.arange(len(codes))[::-1]
                place = np.searchsorted(known, distinct)
                held = place < len(known)
                held[held] = known[place[held]] == distinct[held]
                new = np.flatnonzero(~held)
                if len(new):
                    if len(known) > KNOWN_WORDS:  # only this block's words are still needed
                        needed = np.sort(place[held])
                        known, tokens = known[needed], tokens[needed]
                    new = new[np.argsort(distinct[new])]
                    raw = data.tobytes()
                    words = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
                    place = np.searchsorted(known, distinct[new])
                    known, tokens = np.insert(known, place, distinct[new]), np.insert(tokens, place, model.counts(words))
                each = tokens[np.searchsorted(known, distinct)][codes] if len(codes) else np.zeros(0, np.int64)
                parts.append((np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(each)])[bounds])))
            words, total = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(total)], [id_col, "n_words", "n_tokens"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        count, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_words long, n_tokens long")
