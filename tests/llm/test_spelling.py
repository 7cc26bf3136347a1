"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random

import pytest

from kiln.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    """Form, root, count, number of near words and the form's count of every word."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("block", [spelling.BLOCK, 16])
def test_variants_match_comparing_all_words(spark, monkeypatch, block):
    """Words over few letters, so that many are near, also in groups that are cut into blocks."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.choice([1, 2, 6, 7, 8, 9]))) for _ in range(900)} | {"x" * 3000, "x" * 3001}
    counts = {w: 10 ** draw.randrange(6) * draw.randrange(1, 4) for w in words}
    table = spark.createDataFrame(list(counts.items()) + [(None, 5)], "word string, n int")
    found = spelling.group_variants(table).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == grouped(counts)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([("Übergang, STRASSEN strassen? short",), (None,), ("",), ("naïveté1naïvetés",), ("naïveté",)], "text string")
    runs = [r[0] for r in docs.select(spelling.letter_runs("text")).collect()]
    assert runs == [["Übergang", "strassen", "strassen"], [], [], ["naïveté", "naïvetés"], ["naïveté"]]
    counted = spelling.count_words(docs.selectExpr("'strassen' AS word").unionAll(docs.selectExpr("'few' AS word")))
    assert [tuple(r) for r in counted.collect()] == [("strassen", 5)]
    assert spelling.group_variants(counted.filter("false")).count() == 0
