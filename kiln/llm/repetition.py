"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that equals itself when shifted by its period. Periods
are searched scale by scale, each scale covering those from one power of two to the
next. Its blocks of words are compared with the words that follow at every distance
of the scale: the sum of squared differences of word numbers comes from a convolution
in exact integer arithmetic, and is zero where a block occurs again. Such a distance is
the seed of a run, which is then extended word by word in both directions.

Any run of four periods holds a whole block of its scale together with the block's next
occurrence, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import slices
from kiln.llm.corpus import body

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Transforms of up to 2**27 numbers exist modulo this prime; 31 generates all its residues.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
#: Numbers transformed at once, and words compared at once when a run is extended.
AT_ONCE = 1 << 17
STRIDE = 64

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@lru_cache(maxsize=64)
def powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, dtype=np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % PRIME])
    return out[:, None]


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column, in bit-reversed order."""
    size, count = columns.shape
    half = size // 2
    while half:
        pairs = columns.reshape(-1, 2, half, count)
        low, high = pairs[:, 0], pairs[:, 1]
        columns = np.stack([(low + high) % PRIME, (low + PRIME - high) * powers(2 * half, False) % PRIME], axis=1)
        half //= 2
    return columns.reshape(size, count)


def restore(columns: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    size, count = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, count)
        low, high = pairs[:, 0], pairs[:, 1] * powers(2 * half, True) % PRIME
        columns = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=1)
        half *= 2
    return columns.reshape(size, count) * np.uint64(pow(size, -1, PRIME)) % PRIME


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur again, ``size`` to ``2 * size - 1`` words later.

    Returns the start and the distance of each occurrence. Differences are summed modulo a
    prime: no occurrence is missed, and the rare false ones have to be sorted out by comparison.
    """
    found = []
    step = max(1, AT_ONCE // (2 * size))
    for first in range(0, len(starts), step):
        at = starts[first:first + step]
        block = codes[at + np.arange(size)[:, None]].astype(np.uint64)
        window = codes[np.minimum(at + np.arange(size, 3 * size)[:, None], len(codes) - 1)].astype(np.uint64)
        padded = np.concatenate([block[::-1], np.zeros_like(block)])
        products = restore(transform(padded) * transform(window) % PRIME)[size - 1:2 * size - 1]
        squares = np.cumsum(np.concatenate([np.zeros_like(at[None], dtype=np.uint64), window * window % PRIME]), axis=0)
        squares = squares[size:2 * size] - squares[:size] + (block * block % PRIME).sum(axis=0)
        shift, column = np.nonzero((squares + 2 * (PRIME - products)) % PRIME == 0)
        found.append((at[column], shift + size))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def reach(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, enough: int | None = None) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``distance`` later.

    Counting may stop once there are ``enough``.
    """
    out, last = np.zeros(len(at), dtype=np.int64), len(codes) - 1
    stride = min(STRIDE, enough or STRIDE)
    ahead, rows = np.arange(stride) * step, AT_ONCE // stride
    for first in range(0, len(at), rows):
        active = np.arange(first, min(first + rows, len(at)))
        while len(active):
            places = (at[active] + out[active] * step)[:, None] + ahead
            same = codes[np.clip(places, 0, last)] == codes[np.clip(places + distance[active][:, None], 0, last)]
            length = np.where(same.all(axis=1), stride, same.argmin(axis=1))
            out[active] += length
            active = active[(length == stride) & (out[active] < (enough or len(codes)))]
    return out


def find_runs(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a row of word numbers.

    The row begins and ends with a number that occurs once, and such numbers stand between
    texts, so no run crosses them; ``longest`` is the length of the longest text.
    """
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    gap = np.full(len(codes), len(codes), dtype=np.int64)  # distance to the word's next occurrence
    gap[order[:-1][again]] = np.diff(order)[again]
    covered = np.zeros(len(codes), dtype=np.int64)  # where the runs found so far end that hold a position
    found, size = [], 1
    while LEAST_PERIODS * size <= longest:
        # A block can only occur again within the scale if each of its words does.
        starts = np.flatnonzero(gap < 2 * size) * size
        starts = starts[covered[starts] < starts + 3 * size]
        at, distance = occurrences(codes, starts, size)
        new = covered[at] < at + distance + size  # else it repeats a run by a multiple of its period
        at, distance = at[new], distance[new]
        real = reach(codes, at, distance, 1, size) >= size
        at, distance = at[real], distance[real]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        # Neighbouring blocks with the same distance belong to one run.
        joined = (np.diff(at) == size) & (np.diff(distance) == 0)
        first, last = np.flatnonzero(np.r_[True, ~joined][:len(at)]), np.flatnonzero(np.r_[~joined, True][:len(at)])
        period = distance[first]
        begin = at[first] - reach(codes, at[first] - 1, period, -1)
        end = at[last] + reach(codes, at[last], period, 1) + period
        whole = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        for a, b in zip(begin[whole].tolist(), end[whole].tolist()):
            covered[a:b] = np.maximum(covered[a:b], b)
        found.append((begin[whole], (end - begin)[whole], period[whole]))
        gap = np.append(gap, len(codes)) if len(gap) % 2 else gap
        gap, size = np.maximum(gap[::2], gap[1::2]), 2 * size
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, cut at ASCII white space, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = lists.flatten(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), np.bincount(rows[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def list_of(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), values)


def collapse(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text of an array without nulls."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) + text_of + 1  # one separator before each text, one at the end
    codes = np.arange(len(words) + len(texts) + 1) + len(coded.dictionary)
    codes[place] = coded.indices.to_numpy()
    start, length, period = find_runs(codes, int(counts.max(initial=0)))

    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = (np.cumsum(edges)[:-1] == 0)[place]
    begins = np.cumsum(counts) - counts + np.arange(len(texts)) + 1
    owner = np.searchsorted(begins, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    left = list_of(words.filter(pa.array(kept)), np.bincount(text_of[kept], minlength=len(texts)))
    return counts, list_of(runs, np.bincount(owner, minlength=len(texts))), pc.binary_join(left, " ")


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """Find the runs of every document and cut each down to its first period.

    Returns ``document`` (the whole row, whatever its columns), ``n_words``, ``runs`` in the
    order of start and period, and ``collapsed``: the words that no run repeats, joined by
    spaces. A null, empty or blank text has no words and no runs. Repeated rows are
    treated one by one, and an empty table gives an empty one. Texts are handled in slices of
    bounded size; a single text takes memory in proportion to its length.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), body("text").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            counts, runs, left = collapse(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts.astype(np.int64)), runs, left],
                                             ["document", "n_words", "runs", "collapsed"])

    kind = packed.schema["document"].dataType.simpleString()
    return packed.mapInArrow(work, f"document {kind}, n_words long, runs {RUNS}, collapsed string")


def strongest(runs: Column | str) -> Column:
    """The run with the most periods, compared as exact fractions; the first of equal ones, null if there is none."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUNS[len("array<"):-1]), better)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Count of runs, strongest run, and digests of all runs and of the collapsed text, by ``doc_id``."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("best")
    return collapse_repetition(docs.select("doc_id", "text")).withColumn("best", strongest("runs")).select(
        "document.doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda s: F.concat(s, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
