"""Token files: blocks and whole tables are read back as they were written."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from daymark.llm import token_files
from daymark.llm.queries import tokenizer


@pytest.mark.parametrize("share", [0.0, 0.5, 0.98, 1.0])
@pytest.mark.parametrize("highest", [0, 1, 50_256, 2**32 - 1])
def test_any_stretch_is_read_back(highest, share):
    rng = np.random.default_rng(highest % 97)
    for count in (1, token_files.BLOCK, 2 * token_files.BLOCK + 5):
        ids = (rng.random(count) ** 6 * highest).astype("<u4")
        ids[rng.integers(count)] = highest
        data, blocks = token_files.pack(ids, share)
        assert (token_files.unpack(data, blocks, count) == ids).all()
        for start, stop in rng.integers(0, count + 1, (20, 2)):
            assert (token_files.unpack(data, blocks, count, start, stop) == ids[start:stop]).all()


def test_outliers_do_not_widen_a_block():
    ids = np.arange(token_files.BLOCK, dtype="<u4") % 16 + 1000
    even = len(token_files.pack(ids)[0])
    ids[[7, 900]] = 4_000_000_000
    assert len(token_files.pack(ids)[0]) == even + 2 * 6


def test_documents_come_back_in_order(spark, tmp_path):
    # Made up: a null, an empty and a long text, repeated and null ids, ids that a double can't hold, a clashing column.
    long = "one two three " * 40_000
    rows = [(1152921504606846977, "last"), (3, None), (1, ""), (2, long), (None, "no id"), (4, "twice"), (4, "twice"), (4, "other"), (-5, "ünïcode ☃")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, first int").repartition(3)
    path = os.path.join(tmp_path, "ids")
    token_files.write(docs, tokenizer("byte_bpe_50k.json"), path, end_id=2, segment_ids=100)
    found = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -5, 1, 2, 3, 4, 4, 4, 1152921504606846977]
    encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = sorted((i or -99, t or "") for i, t in rows)
    want = [(i, [*encoder.encode(t, add_special_tokens=False).ids, 2]) for i, t in texts]
    got = [(r.doc_id or -99, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got) == sorted(want)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_no_documents(spark, tmp_path):
    path = os.path.join(tmp_path, "ids")
    token_files.write(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer("byte_bpe_50k.json"), path)
    assert token_files.read(spark, path).collect() == []
