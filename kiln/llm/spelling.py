"""Spelling variants: words one letter apart, grouped under their common form.

Two words one edit apart share their first half or their second half, so only words
that agree in a half are compared. There, a bitset for every letter at every position says
which words have it. All words are read at once, letter by letter, and the sets of words
that match so far exactly or with one error are carried along as bits, 64 words to a
machine word. A letter too many shifts the position from which the sets are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.corpus import body, saved
from kiln.llm.groups import deal_units, units

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near word that occurs this many times as often.
RATIO = 10
#: Words compared at once, and letters held for them.
BLOCK = 2048
MOST_LETTERS = 1 << 20

LINKS = "word string, near string, near_n long"


def letter_runs(text: Column | str, least: int = LEAST_LETTERS) -> Column:
    """All maximal runs of at least ``least`` Latin letters, with A to Z in lower case."""
    pattern = rf"[A-Za-zÀ-ÿ]{{{least},}}"
    return F.regexp_extract_all(F.translate(body(text), CAPITALS, SMALL), F.lit(pattern), F.lit(0))


def count_words(occurrences: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` for words that are long and frequent enough."""
    return (occurrences.filter(F.length("word") >= LEAST_LETTERS).groupBy("word")
            .agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT))


def first_half(length):
    """How many letters words of this length, or one more, are compared by at the front."""
    return (length + 1) // 2


def halves(words: DataFrame) -> DataFrame:
    """Four rows a word, one for each ``half`` it may share with a near word.

    ``shorter`` is the length of the shorter word of a pair: the word's own, or one less for
    pairs in which it is the longer one. A pair agrees in ``first_half(shorter)`` letters at
    the front, or else in the remaining ones at the end.
    """
    length = F.length("word")
    pairs = words.withColumn("shorter", F.explode(F.array(length, length - 1))).filter("shorter > 0")
    front = F.floor((F.col("shorter") + 1) / 2).cast("int")
    back = F.col("shorter") - front
    sides = F.array(F.struct(F.lit(True).alias("front"), F.left("word", front).alias("letters")),
                    F.struct(F.lit(False).alias("front"), F.right("word", back).alias("letters")))
    return pairs.withColumn("side_of", F.explode(sides)).select(
        "word", "n", "shorter", "side_of.front",
        F.xxhash64("shorter", "side_of.front", "side_of.letters").alias("half"))


def bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, a multiple of 64 flags, into 64-bit integers."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def near_pairs(letters: np.ndarray, lengths: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked word and any word that has one letter replaced or one more.

    ``letters`` has a row of letter numbers per word, 0 behind its end.
    """
    count, longest = letters.shape
    width = -(-count // 64) * 64
    padded = np.zeros((longest + 1, width), dtype=letters.dtype)
    padded[:longest, :count] = letters.T
    having = np.stack([bitsets(row == np.arange(letters.max() + 1)[:, None]) for row in padded])
    ends = np.zeros(width, dtype=np.int64)
    ends[:count] = lengths
    of_length = bitsets(ends == np.arange(longest + 2)[:, None])

    asked = asked[np.argsort(-lengths[asked], kind="stable")]
    size = lengths[asked]
    exact = np.full((len(asked), width // 64), ~np.uint64(0))
    replaced, longer = np.zeros_like(exact), np.zeros_like(exact)
    for i in range(longest):
        on = int(np.searchsorted(-size, -i, "left"))  # words with a letter here come first
        if not on:
            break
        letter = letters[asked[:on], i]
        here, ahead = having[i, letter], having[i + 1, letter]
        replaced[:on] = replaced[:on] & here | exact[:on] & ~here
        longer[:on] = (longer[:on] | exact[:on]) & ahead
        exact[:on] &= here
    found = replaced & of_length[size] | (longer | exact) & of_length[size + 1]
    row, part = np.nonzero(found)
    hit, bit = np.nonzero(found[row, part][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
    return asked[row[hit]], part[hit] * 64 + bit


def compare(table: pa.Table) -> pa.RecordBatch:
    """Links among the words of one or more units, each pair of words once in both directions."""
    words = table["word"].combine_chunks()
    written = np.array(words.to_pylist())
    points = written.view(np.uint32).reshape(len(written), -1)
    _, letters = np.unique(np.append(points, np.uint32(0)), return_inverse=True)
    letters = letters[:-1].reshape(points.shape)
    lengths = (points > 0).sum(axis=1)
    shorter, front, unit, side, n = (table[c].to_numpy() for c in ("shorter", "front", "unit", "side", "n"))

    a, b = near_pairs(letters, lengths, np.flatnonzero(shorter == lengths))
    # Pairs that share the front are taken there and nowhere else.
    common = np.where((same := letters[a] == letters[b]).all(axis=1), letters.shape[1], same.argmin(axis=1))
    met = ((unit[a] == unit[b]) & (shorter[a] == shorter[b]) & (front[a] == front[b])
           & ((side[a] != side[b]) | (side[a] == 0)) & ((common >= first_half(shorter[a])) == front[a]))
    a, b = a[met], b[met]
    grown = lengths[a] < lengths[b]  # found from the shorter word only
    a, b = np.r_[a, b[grown]], np.r_[b, a[grown]]
    return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])


def batches_of_units(parts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Join small units up to about ``2 * BLOCK`` words and ``MOST_LETTERS`` letters."""
    held: list[pa.Table] = []
    rows = longest = 0
    for part in parts:
        longest = max(longest, int(part["shorter"].to_numpy().max()) + 1)
        if held and ((rows + len(part)) * longest > MOST_LETTERS or rows + len(part) > 2 * BLOCK):
            yield pa.concat_tables(held)
            held, rows, longest = [], 0, int(part["shorter"].to_numpy().max()) + 1
        held.append(part)
        rows += len(part)
    if held:
        yield pa.concat_tables(held)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that one edit turns into each other, in both directions.

    Halves shared by many words are compared in blocks over several tasks.
    """
    shared = halves(words)
    large = saved(shared.groupBy("half").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK), "spelling-halves")
    members = shared.join(large, "half", "left").withColumn("size", F.coalesce("size", F.lit(1)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_of_units(units(batches)):
            yield compare(table)

    dealt = deal_units(members, "half", F.col("size"), "word", BLOCK)
    return dealt.select("word", "n", "shorter", "front", "unit", "side").mapInArrow(link, LINKS)


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """The last ``root`` that each ``word`` reaches by its ``form``, at most ``most`` steps away.

    Each round doubles the steps taken.
    """
    hops = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    taken = 1
    while taken < most:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        hops = saved(hops.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        taken *= 2
    return hops


def group_variants(words: DataFrame) -> DataFrame:
    """Set every word beside the form it is a rare variant of.

    ``words`` has distinct ``word`` values with their counts ``n``. Near words differ by one
    letter inserted, deleted or replaced. A word's ``form`` is its most frequent near word (the
    first in code-point order on ties) if that occurs at least ``RATIO`` times as often, else
    null; ``root`` is where following forms ends. ``n_near`` counts near words, ``form_n`` is the
    form's count. Null words are left out, and an empty table gives an empty one.
    """
    words = saved(words.filter("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    variant = -F.col("best.minus_n") >= RATIO * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", F.when(variant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, -F.col("best.minus_n")).alias("form_n")), "spelling-forms")
    # Counts grow by the ratio with every step, which bounds their number.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = 1 + int(math.log(max(1, most or 1) / max(1, least or 1), RATIO))
    roots = follow_forms(found.filter("form IS NOT NULL"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
