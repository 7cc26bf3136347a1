"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact TF-IDF cosine of all their words. A word counts
in full if it goes with the label in the examples, or if its beginning does,
which then stands for all words that share it. All others count with a small
weight, so that chance words don't drown the telling ones, while a text that
repeats an example still finds it. The examples lie in an inverted index that is cut into blocks with their
highest weights; blocks that can't hold a nearer example are skipped. The
neighbours vote with their similarity, and are returned as the evidence for a
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.bpe import slices
from kiln.llm.corpus import body, read_corpus, saved

STEM_LETTERS = 5
#: Labelled documents that serve as examples, picked by the hash of their id.
MAX_EXAMPLES = 20_000
#: Words and beginnings that count in full, at most; the least telling ones beyond count as other words do.
MAX_TELLING = 20_000
#: A word or beginning is telling if it changes the share of toxic documents by this factor, ...
LEAST_LIFT = 3.0
#: ... by chance would do so in fewer than one of a million cases (likelihood ratio, one degree of freedom) ...
LEAST_RATIO = 24.0
#: ... and this share of the examples with it have the same label.
LEAST_AGREEMENT = 0.8
#: Weight of a word that isn't telling, against one that is.
PLAIN_WEIGHT = 0.01
#: Neighbours that vote; those as near as the last one vote too.
NEIGHBOURS = 15
#: Weight of the share of toxic examples, in votes.
PRIOR_VOTES = 0.5
REJECT_FROM = 0.7
BLOCK = 256
#: Words in at least this share of the examples are kept as a table, as their lists would name most examples.
COMMON_SHARE = 0.1
#: Similarities closer than this are equal.
SAME = 1e-9
QUERIES_AT_ONCE = 256

SCORED = "score:double,evidence:array<struct<doc_id:bigint,similarity:double,toxic:double>>"


def is_held_out(doc_id: Column | str) -> Column:
    """Rows whose labels are kept for evaluation: a third, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 3 == 1, F.lit(False))


class Vectors(NamedTuple):
    """Sparse unit vectors: the entries of vector ``i`` are ``begins[i]`` to ``begins[i + 1]``."""

    begins: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Exact nearest neighbours by cosine over sparse unit vectors.

    Rare terms have posting lists of (example, weight). Common ones are columns of
    a table, with the largest weight per term and block of ``BLOCK`` examples.
    Examples are ordered by their sides of the table's main axes, so that those
    with the same common words (texts of one language) share blocks.
    """

    def __init__(self, examples: Vectors, terms: int):
        self.size = len(examples.begins) - 1
        rows = np.repeat(np.arange(self.size), np.diff(examples.begins))
        common = np.bincount(examples.terms, minlength=terms) >= max(1.0, COMMON_SHARE * self.size)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        tabled = common[examples.terms]
        table = np.zeros((self.size, int(common.sum())))
        table[rows[tabled], self.column[examples.terms[tabled]]] = examples.weights[tabled]
        sides = table @ np.linalg.eigh(table.T @ table)[1][:, :-6:-1]
        self.order = np.lexsort([np.arange(self.size), *(sides > 0).T])
        self.table = table[self.order]
        self.starts = np.arange(0, self.size, BLOCK)
        self.highest = np.array([self.table[s:s + BLOCK].max(axis=0) for s in self.starts]).reshape(len(self.starts), table.shape[1])

        place = np.empty(self.size, dtype=np.int64)
        place[self.order] = np.arange(self.size)
        listed = np.flatnonzero(~tabled)
        listed = listed[np.argsort(examples.terms[listed], kind="stable")]
        self.rows, self.weights = place[rows[listed]], examples.weights[listed]
        self.cuts = np.searchsorted(examples.terms[listed], np.arange(terms + 1))

    def _from_lists(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Similarity to every example by rare terms alone."""
        begins, counts = self.cuts[terms], self.cuts[terms + 1] - self.cuts[terms]
        at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.rows[at], np.repeat(weights, counts) * self.weights[at], self.size)

    def nearest(self, queries: Vectors, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, similarities and positions of the ``count`` nearest examples, nearest first.

        Those as near as the last one are returned too; examples without a common term never.
        """
        for first in range(0, len(queries.begins) - 1, QUERIES_AT_ONCE):
            begins = queries.begins[first:first + QUERIES_AT_ONCE + 1]
            if not self.size:
                yield from [(np.empty(0), np.empty(0, dtype=np.int64))] * (len(begins) - 1)
                continue
            found, tabled = np.empty((len(begins) - 1, self.size)), np.zeros((len(begins) - 1, self.table.shape[1]))
            for i, (a, b) in enumerate(zip(begins, begins[1:])):
                columns = self.column[queries.terms[a:b]]
                tabled[i, columns[columns >= 0]] = queries.weights[a:b][columns >= 0]
                found[i] = self._from_lists(queries.terms[a:b][columns < 0], queries.weights[a:b][columns < 0])
            bounds = np.maximum.reduceat(found, self.starts, axis=1) + tabled @ self.highest.T

            # The most promising block of each query tells how near an example of another block has to be.
            best, least = bounds.argmax(axis=1), np.full(len(found), SAME)
            for own in (True, False):
                for block, start in enumerate(self.starts):
                    asked = np.flatnonzero((best == block) if own else (best != block) & (bounds[:, block] >= least - SAME))
                    part = slice(start, start + BLOCK)
                    if len(asked):
                        found[asked, part] += tabled[asked] @ self.table[part].T
                    if own and len(asked) and found[:, part].shape[1] >= count:
                        least[asked] = np.maximum(SAME, np.partition(found[asked, part], -count, axis=1)[:, -count])
            for similar, enough in zip(found, least):
                hits = np.flatnonzero(similar >= enough - SAME / 2)
                values = similar[hits]
                if len(hits) > count:
                    near = values >= np.partition(values, -count)[-count] - SAME
                    hits, values = hits[near], values[near]
                ranked = np.lexsort((self.order[hits], -values))
                yield values[ranked], self.order[hits[ranked]]


class Terms(NamedTuple):
    """What texts are compared by: telling beginnings, then all other words of the examples."""

    telling: pa.Array
    words: pa.Array

    def __len__(self) -> int:
        return len(self.telling) + len(self.words)


def count_terms(texts: pa.Array, known: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every term in each text; words that no example has get numbers from ``len(known)`` on."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL]+")
    spelled = split.flatten().dictionary_encode()
    names = spelled.dictionary
    numbers = pc.coalesce(
        pc.index_in(pc.utf8_slice_codeunits(names, 0, STEM_LETTERS), value_set=known.telling),
        pc.add(pc.index_in(names, value_set=known.words), len(known.telling)),
        pa.array(np.arange(len(known), len(known) + len(names)), pa.int64())).to_numpy(zero_copy_only=False).astype(np.int64)
    used = pc.not_equal(names, "").to_numpy(zero_copy_only=False)
    at, span = spelled.indices.to_numpy(), len(known) + len(names) + 1
    keys = (np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy()) * span + numbers[at])[used[at]]
    keys, counts = np.unique(keys, return_counts=True)
    return keys // span, keys % span, counts


def unit_vectors(size: int, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> Vectors:
    """TF-IDF vectors of ``size`` texts from the sorted row, term and count of their terms.

    ``factors`` has the weight of every term and, last, that of words outside the examples. Those
    can't make an example nearer, so they only count for the length of a vector.
    """
    known = len(factors) - 1
    weights = (1 + np.log(counts.astype(float))) * factors[np.minimum(terms, known)]
    lengths = np.sqrt(np.bincount(rows, weights ** 2, size))
    own = terms < known
    return Vectors(np.searchsorted(rows[own], np.arange(size + 1)), terms[own], (weights / lengths[rows])[own])


@dataclass
class Model:
    """The examples by the counts of their terms; each Python worker builds the larger index from them once."""

    known: Terms
    factors: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray

    @property
    def base(self) -> float:
        return (self.toxic.sum() + 0.5) / (len(self.toxic) + 1)

    @cached_property
    def index(self) -> BlockMaxIndex:
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return BlockMaxIndex(unit_vectors(len(self.sizes), rows, self.terms, self.counts, self.factors), len(self.known))


def pick_telling(examples: DataFrame) -> tuple[pa.Array, pa.Array]:
    """Beginnings and longer words that go with the label, from ``text`` and ``toxic`` of the examples."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = F.array_union(F.transform(words, lambda w: F.substring(w, 1, STEM_LETTERS)),
                          F.filter(words, lambda w: F.length(w) > STEM_LETTERS))
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = examples.select("toxic", F.explode(stems).alias("stem")).filter("stem != ''").groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t"))
    expected = F.col("n") * F.lit(toxic / max(1, total))

    def gain(seen: Column, likely: Column) -> Column:
        return F.coalesce(seen * F.ln(F.try_divide(seen, likely)), F.lit(0.0))

    # The likelihood ratio also holds for beginnings in few examples, unlike Pearson's chi squared.
    ratio = 2 * (gain(F.col("t"), expected) + gain(F.col("n") - F.col("t"), F.col("n") - expected))
    lift = (F.col("t") + 0.5) / (expected + 0.5)
    chosen = counts.withColumn("ratio", ratio).filter(
        (F.col("ratio") >= LEAST_RATIO) & (F.greatest("t", F.col("n") - F.col("t")) >= LEAST_AGREEMENT * F.col("n"))
        & ((lift >= LEAST_LIFT) | (lift <= 1 / LEAST_LIFT)))
    picked = [r["stem"] for r in chosen.orderBy(F.desc("ratio"), "stem").limit(MAX_TELLING).collect()]
    return (pa.array([w for w in picked if len(w) <= STEM_LETTERS], pa.string()),
            pa.array([w for w in picked if len(w) > STEM_LETTERS], pa.string()))


def example_words(examples: DataFrame, telling: pa.Array) -> pa.Array:
    """All words of the examples but those that count by a telling beginning."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found = pc.unique(pc.split_pattern_regex(pc.utf8_lower(batch.column(0)), r"[^\pL]+").flatten())
            stems = pc.utf8_slice_codeunits(found, 0, STEM_LETTERS)
            plain = pc.and_(pc.not_equal(found, ""), pc.invert(pc.is_in(stems, value_set=telling)))
            yield pa.RecordBatch.from_arrays([found.filter(plain)], ["word"])

    found = examples.select("text").mapInArrow(words, "word string").distinct().toArrow().column(0).combine_chunks()
    return found.take(pc.sort_indices(found))


def document_frequencies(docs: DataFrame, terms: int, shared: Broadcast) -> np.ndarray:
    """In how many of all documents each of the ``shared`` terms occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        seen = np.zeros(len(known), dtype=np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0)):
            terms = count_terms(batch.column(0), known)[1]
            seen += np.bincount(terms[terms < len(known)], minlength=len(known))
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    counted = docs.select(body("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, dtype=np.int64)
    out[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return out


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    At most ``MAX_EXAMPLES`` labelled documents are examples; document frequencies
    cover all documents. Labels that are null or belong to no document are
    ignored; if rows disagree about a document, it counts as toxic. Where an id is
    repeated with other texts, the first text in order is the example. Equal texts
    are one example, with the share of them that is toxic.
    """
    known = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    labelled = docs.select("doc_id", body("text").alias("text")).join(F.broadcast(known), "doc_id")
    single = saved(labelled.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")), "toxicity-labelled")
    distinct = single.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))
    examples = single.select("doc_id", "text").join(F.broadcast(saved(distinct.select("doc_id", "toxic"), "toxicity-examples")), "doc_id")
    telling, telling_words = pick_telling(examples)
    terms = Terms(telling, example_words(examples, telling))
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    seen = np.append(document_frequencies(docs, len(terms), shared), 0)
    factors = np.log((1 + docs.count()) / (1 + seen)) + 1
    in_full = pc.is_in(terms.words, value_set=telling_words).to_numpy(zero_copy_only=False)
    factors[len(telling):] *= np.where(np.append(in_full, False), 1, PLAIN_WEIGHT)

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            rows, numbers, counts = count_terms(batch.column(0), shared.value)
            begins = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(begins, part.astype(np.int32)) for part in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *lists], ["doc_id", "toxic", "terms", "counts"])

    rows = examples.select("text", "doc_id", "toxic").mapInArrow(
        represent, "doc_id long, toxic double, terms array<int>, counts array<int>").toArrow().sort_by("doc_id")
    shared.destroy()
    numbers, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
    flat = counts.flatten().to_numpy()
    return Model(terms, factors, counts.value_lengths().to_numpy(), numbers.flatten().to_numpy(),
                 flat.astype(np.min_scalar_type(flat.max(initial=0))), rows["doc_id"].to_numpy(), rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` and ``evidence`` to documents, under the struct ``toxicity``.

    ``score`` is the share of toxic neighbours, weighted by similarity and drawn
    slightly towards the share among all examples, which is also the score of an
    empty or null text and of one without any word of the examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(
        [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.float64())])))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in (part for whole in batches for part in slices(whole, 1)):
            queries = unit_vectors(len(batch), *count_terms(batch.column(1), model.known), model.factors)
            near = list(model.index.nearest(queries, NEIGHBOURS))
            scores = [(s @ model.toxic[i] + PRIOR_VOTES * model.base) / (s.sum() + PRIOR_VOTES) for s, i in near]
            similar, at = (np.concatenate(part) for part in zip(*near))
            evidence = pa.StructArray.from_arrays(
                [pa.array(model.ids[at]), pa.array(similar), pa.array(model.toxic[at])], ["doc_id", "similarity", "toxic"])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *(len(s) for s, _ in near)]).astype(np.int32), evidence)
            judged = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], fields=list(kind))
            yield pa.RecordBatch.from_arrays([batch.column(0), judged], ["document", "toxicity"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), body("text").alias("text"))
    return packed.mapInArrow(score, f"document {packed.schema['document'].dataType.simpleString()}, toxicity struct<{SCORED}>")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_corpus(spark, base_dir, "labels").filter(~is_held_out("doc_id")))
    return score_texts(docs, model).select(
        "document.doc_id", is_held_out("document.doc_id").alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= REJECT_FROM).cast("int").alias("predicted"), "toxicity.evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``REJECT_FROM``, all columns kept."""
    model = fit(docs, labels.filter(~is_held_out("doc_id")))
    return score_texts(docs, model).filter(F.col("toxicity.score") < REJECT_FROM).select("document.*")
