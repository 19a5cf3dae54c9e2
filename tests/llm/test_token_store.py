"""Token files: the wavelet matrix against plain arrays, and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellstats.llm import token_store
from cellstats.llm.token_ids import Encoder
from cellstats.llm.wavelet import WaveletMatrix, pack
from cellstats.session import Stages

# Texts made up for the test: contractions, white space runs, marks, other scripts, a special token's name.
TEXTS = ["don't stop.it's a.b", "a  b   c \n d\n\n e \t f", "   x  ", "é é à la. 12ab 3.4 x²y", "!!'s 'sad ''  ", "", None, " lead", "trail ",
         "a  b  　c", "😀 ok 😀😀.x", "a\x85 b \x1c", "say <|endoftext|> twice", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cached_pieces_equal_direct_encoding(tokenizer_path):
    direct = Tokenizer.from_file(tokenizer_path)
    encoder = Encoder(tokenizer_path)
    for _ in range(2):  # the second time every piece is known
        for row, ids, offsets in encoder.encode(pa.array(TEXTS)):
            for i in range(len(offsets) - 1):
                assert ids[offsets[i]:offsets[i + 1]].tolist() == direct.encode(TEXTS[row + i] or "", add_special_tokens=False).ids


@pytest.mark.parametrize("top,size", [(1, 5), (50_000, 3000), (70_000, 1200), (2, 0)])
def test_wavelet_matrix_answers_like_an_array(top, size):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    ids[::3] = min(7, top - 1)
    matrix = WaveletMatrix(pack(ids, np.array([4]), np.array([0, size])))
    assert matrix.tokens().tolist() == ids.tolist()
    for i in range(0, size, 97):
        assert matrix.access(i) == ids[i]
        assert matrix.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
        assert matrix.locate(int(ids[i]), int((ids[:i] == ids[i]).sum())) == i
    assert matrix.count(1 << 20) == 0


def test_files_hold_all_documents_in_id_order(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_store, "FILE_TOKENS", 40)
    rows = [(100 - i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (5, "again", "y"), (5, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    stages = Stages(spark, "test")
    listed = stages.save(token_store.write_tokens(docs, "doc_id", "text", tokenizer_path, f"{stages.folder}/tokens"), "list")
    got = sorted(map(tuple, token_store.read_tokens(listed, "doc_id").collect()), key=lambda r: r[1])
    direct, start, want = Tokenizer.from_file(tokenizer_path), 0, []
    for i, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = direct.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert token_store.read_tokens(listed.limit(0), "doc_id").count() == 0
