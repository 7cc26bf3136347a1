"""Repeated stretches against a search that tries every period."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from kiln.llm import repetition


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, found by comparing all words at every distance."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i + period - start
                stretch = words[start:start + length]
                smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, period))
                if length >= max(6, 4 * period) and smallest:
                    out.append((start, length, period))
                start = None
    return sorted(out, key=lambda run: (run[0], run[2]))


def made_up_words(draw: random.Random) -> list[str]:
    letters, words = draw.choice(["a", "ab", "abc", "abcdefgh"]), []
    while len(words) < draw.choice([0, 5, 40, 150]):
        part = [draw.choice(letters) for _ in range(draw.randrange(1, 13))]
        words += (part * draw.randrange(1, 9))[:draw.randrange(1, 60)]
    return words


def test_runs_match_trying_every_period():
    """Texts over tiny alphabets, so that runs overlap, nest and touch."""
    draw = random.Random(3)
    texts = [made_up_words(draw) for _ in range(600)]
    counts, runs, left = repetition.collapse(pa.array([draw.choice([" ", "\t\n "]).join(t) + draw.choice(["", " "]) for t in texts]))
    assert counts.tolist() == [len(t) for t in texts]
    for words, found, rest in zip(texts, runs.to_pylist(), left.to_pylist()):
        expected = all_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert rest == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_and_long_runs():
    unit = [str(i) for i in range(5000)]
    _, runs, left = repetition.collapse(pa.array([" ".join(unit * 4 + unit[:7]), "x " * 50_000]))
    assert runs.to_pylist() == [[{"start": 0, "length": 20_007, "period": 5000}], [{"start": 0, "length": 50_000, "period": 1}]]
    assert left.to_pylist() == [" ".join(unit), "x"]


def test_documents_with_odd_rows(spark):
    """Null and empty texts, repeated rows, a space that cuts no words, and a column named like a result."""
    texts = [None, "", " \t", "go " * 6, "go " * 6, "go " * 5, "a\u00a0a " * 3 + "b", "a b " * 4 + "a " * 6]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = repetition.collapse_repetition(docs).withColumn("best", repetition.strongest("runs")).orderBy("document.doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 6, 6, 5, 4, 14]
    assert [r.collapsed for r in rows] == ["", "", "", "go", "go", "go go go go go", "a a a a a a b", "a b"]
    assert [r.best and tuple(r.best) for r in rows[3:]] == [(0, 6, 1), (0, 6, 1), None, None, (8, 6, 1)]
    assert {r.document.runs for r in rows} == {"mine"}
    assert repetition.repetition_digests(docs.filter("false")).count() == 0


def test_strongest_run_is_chosen_exactly(spark):
    runs = [(5, 40, 10), (0, 8, 2), (9, 12, 3), (30, 9, 2), (50, 18, 4)]
    row = spark.range(1).select(F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(r, ("start", "length", "period"))])
                                          for r in runs]).alias("runs")).select(repetition.strongest("runs").alias("best")).first()
    assert tuple(row.best) == (30, 9, 2)
