import os

import numpy as np
import pytest

from lodestream.llm import bpe
from tests.llm.helpers import documents

TEXTS = [None, "", " ", "it's  a test\n\n  we'll see", "x" * 5000, " " * 3000 + "end", "l'été " * 900,
         "a'" * 400 + "'re" * 500, "日本語 テキスト 123 " * 300, "1234567890" * 300, "\t\n" * 700 + "we've"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_equals_whole_text_encoding_and_decodes_back(spark, ranks):
    docs = documents(spark, TEXTS + [TEXTS[6]])
    docs = docs.union(docs.where("doc_id = 6"))  # one row twice
    rows = bpe.decode(bpe.encode(docs, ranks, chunk_chars=100, overlap=20), ranks).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS) + 1), 6])
    whole = bpe._encoding(ranks)
    for r in rows:
        text = ([*TEXTS, TEXTS[6]])[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert r.n_tokens == len(r.ids) // 4
        assert r.decoded.decode() == text


def test_white_space_before_a_chunk_start_splits_as_in_the_whole_text(spark, ranks):
    gaps = ["\n\n", "\n\n\n", " \n", "\t\t", "\n" * 30, "\n\n" * 80]
    texts = [("word " * 200)[: 100 * k - len(gap)] + gap + "next words " * 30 for gap in gaps for k in (2, 3)]
    whole = bpe._encoding(ranks)
    for r in bpe.encode(documents(spark, texts), ranks, chunk_chars=100, overlap=20).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(texts[r.doc_id])


def test_empty_table(spark, ranks):
    assert bpe.encode(documents(spark, ["a"]).where("false"), ranks).count() == 0


def test_pieces_join_to_the_text_at_true_boundaries():
    text = "".join(TEXTS[3:])
    true = set(bpe.boundaries(text).tolist())
    for size, overlap in ((50, 4), (64, 16), (1000, 30)):
        chunks = [text[i : i + size + overlap] for i in range(0, max(len(text) - overlap, 1), size)]
        pieces = bpe.stitch(chunks, [bpe.edge_boundaries(c, size, overlap) for c in chunks], size)
        assert "".join(pieces) == text
        assert set(np.cumsum([len(p) for p in pieces]).tolist()) <= true
