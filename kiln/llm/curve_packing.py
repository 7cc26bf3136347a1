"""Packing tokenized documents into training sequences of a fixed length.

Documents with similar contents should share a sequence. Each text becomes a vector of
hashed letter groups, is projected to a few dimensions and gets its place on a Hilbert
curve through that space, on which neighbours are alike. Sorted along the curve, the
documents of each task are laid end to end and cut wherever a sequence is full. What is
left at the end of a task fills sequences whose lengths are powers of two, so nothing has
to be padded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.bpe import WORD, Vocabulary, slices
from kiln.llm.corpus import body, read_corpus

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Letters in a group, hashed features, dimensions of the curve and bits of each.
GROUP = 4
FEATURES = 256
DIMENSIONS = 4
BITS = 15
#: The split pattern of byte-level tokenizers, and what it comes to where no white space touches other white space.
SPLIT = WORD.pattern
QUICK_SPLIT = SPLIT.replace(r"\s+(?!\S)|", "")

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def text_vectors(texts: pa.Array) -> np.ndarray:
    """A unit vector of hashed letter groups for each text, zero for those shorter than a group."""
    lengths = pc.binary_length(texts).to_numpy()
    said = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    rows, ends = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths, dtype=np.int64)
    for back in range(1, GROUP):  # groups don't reach into the next text
        rows[np.maximum(ends - back, 0)[ends > 0]] = len(texts)
    groups = np.zeros(max(0, len(said) - GROUP + 1), dtype=np.uint32)
    for i in range(GROUP):
        groups = groups << np.uint32(8) | said[i:len(groups) + i]
    features = groups * np.uint32(2654435761) >> np.uint32(24)
    counts = np.bincount(rows[:len(groups)] * FEATURES + features, minlength=(len(texts) + 1) * FEATURES)
    vectors = np.sqrt(counts[:len(texts) * FEATURES].reshape(-1, FEATURES))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve; ``points`` has a row of ``bits``-bit integers each."""
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):  # turn and mirror each cube as the curve enters it
        below = (1 << bit) - 1
        for axis in x:
            set_ = axis >> bit & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(set_, below, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


class Tokenizer:
    """Token ids of texts by a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: Vocabulary):
        if (np.diff(vocabulary.merged) <= 0).any() or vocabulary.byte_ids.max() > vocabulary.merged.min():
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {token: i for i, token in vocabulary.tokens.items() if i not in set(vocabulary.special.values())}
        self.careful, self.quick = (tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)
            for name, pattern in (("careful", SPLIT), ("quick", QUICK_SPLIT)))
        self.touching = re.compile(r"\s\s")

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, special tokens recognised, and the end of the document."""
        by = self.careful if self.touching.search(text) else self.quick
        return np.append(by.encode_to_numpy(text, allowed_special="all"), np.uint32(END_OF_DOCUMENT))


class Stream:
    """Documents laid end to end: rows of (document, ids before this part, all its ids) and their ids."""

    def __init__(self, rows: list[tuple[int, int, int]], ids: list[np.ndarray]):
        self.rows = np.array(rows, dtype=np.int64).reshape(-1, 3)
        self.begins = np.cumsum([0, *map(len, ids)])
        self.ids = np.concatenate([np.empty(0, np.uint32), *ids]).astype("<u4")

    def cut(self, edges: np.ndarray, first: int, documents: pa.Array) -> pa.RecordBatch:
        """Pieces of the sequences between ascending ``edges``, numbered from ``first`` on."""
        starts = np.union1d(self.begins[self.begins < edges[-1]], edges[:-1])
        stops = np.append(starts[1:], edges[-1])
        part, sequence = np.searchsorted(self.begins, starts, "right") - 1, np.searchsorted(edges, starts, "right") - 1
        document, before, total = self.rows[part].T
        offsets = pa.py_buffer((np.append(starts, edges[-1]) * 4).astype(np.int32))
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(self.ids)])
        columns = [documents.take(pa.array(document)), before + starts - self.begins[part], stops - starts, ids, total,
                   first + sequence, starts - edges[sequence]]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                          ["document", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def powers_of_two(total: int) -> np.ndarray:
    """Edges of sequences whose lengths are the powers of two that make up ``total``, longest first."""
    return np.cumsum([0, *(1 << i for i in range(total.bit_length() - 1, -1, -1) if total >> i & 1)])


def pack_documents(docs: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Cut the token ids of all documents into sequences of ``sequence`` ids, alike documents together.

    Returns one row per piece: ``document`` (the row's other columns than ``text``, whatever their
    names), ``start`` and ``length`` within the document's ids, the ``ids`` as little-endian 32-bit
    integers, ``doc_tokens`` (all ids of the document), ``sequence_id`` and the piece's ``offset``
    in its sequence. Each document ends with ``END_OF_DOCUMENT``, which is all that a null or empty
    text has. Only the last sequences of a task are shorter; their lengths are powers of two.
    Repeated rows are packed one by one, and an empty table gives no sequences.

    Texts are sorted along the curve over all tasks. Equal texts are dealt out by ``doc_id``, so a large
    group of copies doesn't meet in one task.
    """
    spark = docs.sparkSession
    directions, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(FEATURES, DIMENSIONS)))
    shared = spark.sparkContext.broadcast(Vocabulary(vocabulary_path))

    @F.arrow_udf("long")
    def place_on_curve(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        vectors = np.concatenate([np.empty((0, DIMENSIONS)), *(text_vectors(part.column(0)) @ directions for part in slices(whole, 0))])
        return pa.array(hilbert_keys(((vectors + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple[int, int, int]] = []  # of the sequence that isn't full yet
        ids: list[np.ndarray] = []
        documents = None
        for batch in (part for whole in batches for part in slices(whole, 1)):
            known = batch.column(0) if documents is None else pa.concat_arrays([documents, batch.column(0)])
            held = len(known) - len(batch)
            for i, text in enumerate(batch.column(1)):
                ids.append(tokenizer.encode(text.as_py()))
                rows.append((held + i, 0, len(ids[-1])))
            stream = Stream(rows, ids)
            full = len(stream.ids) // sequence
            if full:
                yield stream.cut(np.arange(full + 1) * sequence, number, known)
                number += full
            first = int(np.searchsorted(stream.begins, full * sequence, "right")) - 1
            inside = full * sequence - int(stream.begins[first])
            rows, ids = rows[first:], ids[first:]
            if rows:
                document, before, total = rows[0]
                rows[0], ids[0] = (document, before + inside, total), ids[0][inside:]
            documents = known.take(pa.array([r[0] for r in rows], pa.int64()))
            rows = [(i, *r[1:]) for i, r in enumerate(rows)]
        if rows:
            stream = Stream(rows, ids)
            yield stream.cut(powers_of_two(len(stream.ids)), number, documents)

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    placed = docs.select(F.struct(*others).alias("document"), body("text").alias("text")).withColumn("curve", place_on_curve("text"))
    order = ["curve", "document.doc_id", "text"]
    return (placed.repartitionByRange(*order[:2]).sortWithinPartitions(*order).select("document", "text")
            .mapInArrow(pack, f"document {placed.schema['document'].dataType.simpleString()}, {PIECES}"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of all documents with its place, packed with the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), path).select(
        "document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
