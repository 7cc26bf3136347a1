"""Deduplication, sharding, mixing and the similarity join on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import chunk_dedup, jaccard_join, mixing, sharding
from tests.helpers import assert_matches_sql

SCHEMA = "doc_id long, text string, source string, kept string, row long"
LONG = "One sentence of a long text. " * 3000


def table(spark, rows):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "mine", 7) for i, t, s in rows], SCHEMA)


ODD = [(1, "same", "a"), (2, "same", "b"), (2, "same", "b"), (3, None, None), (4, "", "a"), (None, "same", "a"),
       (5, LONG, "a"), (6, LONG, "a"), (7, LONG + "!", "a")]


@pytest.mark.parametrize("identifiers", [
    chunk_dedup.IDENTIFIERS, (lambda chunk: F.length(chunk), chunk_dedup.IDENTIFIERS[0])])
def test_copies_of_odd_rows(spark, identifiers):
    """Also with an identifier that clashes, which has to be noticed and replaced."""
    found = chunk_dedup.mark_copies(table(spark, ODD), identifiers).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
        (0, 2, 4, False), (1, 2, 4, False), (2, 2, 4, False), (2, 2, 4, True), (3, 4, 2, False), (4, 4, 2, True),
        (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True)]


def test_identifiers_that_always_clash_are_an_error(spark):
    with pytest.raises(ValueError):
        chunk_dedup.mark_copies(table(spark, [(1, "ab", "a"), (2, "cd", "a")]), (lambda chunk: F.length(chunk),))


def test_dropping_copies_keeps_all_columns(spark):
    left = chunk_dedup.drop_copies(table(spark, ODD))
    assert left.columns == ["doc_id", "text", "source", "kept", "row"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 6, 7]


def test_copies_match_sql(spark, odd):
    assert_matches_sql(chunk_dedup.exact_dedup(spark, odd).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"), odd, chunk_dedup.EXACT_DEDUP_SQL)


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(1)
    docs = table(spark, [(i, "x" * draw.randrange(2000), "a") for i in range(600)] + [(None, None, None)])
    rows = sharding.shard_documents(docs, 4).collect()
    sizes = {s: sum(r["size"] for r in rows if r.shard == s) for s in range(4)}
    assert max(sizes.values()) - min(sizes.values()) < 2100
    for s in sizes:
        assert sorted(r.place for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_rebalancing_moves_few_slots(spark, tmp_path):
    records = spark.range(4000).select(sharding.slot_of("id", 256).alias("slot"), F.lit(10).alias("size"))
    sizes = sharding.slot_sizes(records, 256)
    before = {r.slot: r.shard for r in sharding.rebalance(sizes, 4, str(tmp_path / "map")).collect()}
    after = {r.slot: r.shard for r in sharding.rebalance(sizes, 5, str(tmp_path / "map")).collect()}
    assert len(before) == len(after) == 256 and set(after.values()) == set(range(5))
    moved = [s for s in before if before[s] != after[s]]
    assert len(moved) < 256 * 0.3
    assert sorted(p.name for p in (tmp_path / "map").iterdir()) == ["version=1", "version=2"]


def test_targets_reshare_what_is_cut(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 450 words: "a" stops at 20; 430 go by 1, 2 and 3 parts; null stops at 180 and "c" at 166.67.
    assert found["a"] == 20 and found[None] == 180
    assert found["b"] == pytest.approx(250 / 3) and found["c"] == pytest.approx(500 / 3)


def test_mix_is_near_its_targets_and_repeatable(spark):
    draw = random.Random(2)
    docs = table(spark, [(i, "w " * draw.randrange(1, 200), "ab"[i % 3 == 0]) for i in range(600)] + [(None, None, None)])
    sizes = mixing.document_sizes(docs)
    first = mixing.take_copies(sizes, sizes).collect()
    assert sorted(first, key=str) == sorted(mixing.take_copies(sizes, sizes).collect(), key=str)
    for source in "ab":
        own = [r for r in first if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in first)


def test_similar_documents_match_brute_force(spark):
    """Near copies in small and in large groups, which are split and dealt in blocks."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "...", "two words", "Two, words!"]
    for size in (1, 2, 30):
        for _ in range(4):
            base = draw.choices(words, k=120)
            for _ in range(size):
                copy = list(base)
                for _ in range(draw.randrange(4)):
                    copy[draw.randrange(120)] = draw.choice(words)
                texts.append(" ".join(copy))
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    sets = [set(jaccard_join.Shingler()(t or "").tolist()) for t in texts]
    near = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]

    def lowest(i):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = {r.doc_id: r for r in jaccard_join.join_similar(docs, small=8).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {
        i: (len(n), lowest(i)) for i, n in enumerate(near)}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_similar_documents_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(100)]
    near = [" ".join(words[:n]) for n in (100, 99, 98, 98)]
    docs = table(spark, [(None, near[0], "a"), (None, near[1], "a"), (7, near[2], "a"), (None, near[3], "a"), (None, "other", "a")])
    found = jaccard_join.join_similar(docs).collect()
    assert sorted((r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (3, 7, False), (3, 7, False), (3, 7, False), (3, 7, True)]
    assert jaccard_join.drop_similar(docs).count() == 2


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert chunk_dedup.mark_copies(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert jaccard_join.join_similar(none).count() == 0
