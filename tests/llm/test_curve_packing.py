"""Packing along a curve: the curve itself, and that every token lies in one piece."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiln.llm import curve_packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
    keys = curve_packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once(spark):
    """Made-up texts with special tokens, touching white space, no text, copies and a long one."""
    texts = ["plain words here", None, "", "a  b\n\n c   d ", "<|endoftext|> in <|endoftext|>text", "x" * 5000,
             "long text, " * 9000, "don't  ", "\r\n\t", "naïve 漢字 🙂🙂", "1 22 333 !!! ??"] + ["copy of a text"] * 300
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    pieces = curve_packing.pack_documents(docs.repartition(3), VOCABULARY, 256).collect()
    reference = Tokenizer.from_file(VOCABULARY)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.document.ids == "mine" and p.length * 4 == len(p.ids) > 0
        by_document[p.document.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        expected = reference.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_document[i], key=lambda p: p.start)
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == expected
        assert {p.doc_tokens for p in parts} == {len(expected)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0  # full, or a power of two
    assert curve_packing.pack_documents(docs.filter("false"), VOCABULARY).count() == 0


def test_alike_texts_are_neighbours():
    import pyarrow as pa
    vectors = curve_packing.text_vectors(pa.array(["one two three four", "one two three five", "", "ab", "völlig anders"]))
    near = vectors @ vectors.T
    assert near[0, 1] > 0.7 > 0.3 > near[0, 4] and near[2, 2] == near[3, 3] == 0
