"""Byte-pair encoding and decoding of whole texts.

The distinct words of a batch are laid out as one long row of byte tokens. An
index maps every mergeable pair to all its positions. The ranks that occur are
taken in ascending order; each merges all its positions at once and enters the
pairs that arise into the index. A merge can only create pairs of higher rank,
so one ascending sweep gives what merging word by word gives.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import body, read_corpus

#: The split pattern of byte-level tokenizers: contractions, words, numbers, signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Signs that often end a word and are a piece of their own there.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

WORDS_PER_INDEX = 200_000
#: Texts are encoded in slices of about this size, which bounds a task's memory.
SLICE_BYTES = 8 << 20
AT_ONCE = 500_000


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file in JSON form."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, characters = stored["model"]["vocab"], byte_characters()
        to_byte = {c: b for b, c in characters.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.array([ids[characters[b]] for b in range(256)], dtype=np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.left, self.right, self.merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3).T
        pairs = self.left << 32 | self.right
        self.rank_order = np.argsort(pairs, kind="stable")
        self.sorted_pairs = pairs[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 for pairs that never merge."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_pairs, pairs), len(self.sorted_pairs) - 1)
        return np.where(self.sorted_pairs[at] == pairs, self.rank_order[at], -1)


class PairIndex:
    """Positions of every mergeable pair in a row of tokens, by merge rank."""

    def __init__(self):
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        known = ranks >= 0
        ranks, positions = ranks[known], positions[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, part in zip(ranks[np.r_[0, cuts]].tolist(), np.split(positions, cuts)):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(part)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Active ranks in ascending order with their positions, those added meanwhile too."""
        while self.active:
            rank = heapq.heappop(self.active)
            positions = np.sort(np.concatenate(self.positions.pop(rank)))
            yield rank, positions[np.r_[True, positions[1:] != positions[:-1]]]


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each non-empty word, as the bytes of 32-bit integers."""
    if not words:
        return []
    raw = [w.encode("utf-8") for w in words]
    lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    row = vocabulary.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    size = len(row)
    row = np.append(row, np.int32(-1))
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    ends = np.cumsum(lengths)
    after[ends - 1] = size  # position `size` stands for "none" on both sides
    before[ends - lengths] = size

    index = PairIndex()
    inside = np.flatnonzero(after[:size] < size)
    index.add(vocabulary.ranks(row[inside], row[inside + 1]), inside)
    for rank, at in index:
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(row[at] == left) & (row[after[at]] == right)]
        if left == right and len(at) > 1:  # of overlapping pairs in a run, every other one merges
            starts = np.r_[True, after[at[:-1]] != at[1:]]
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(starts, nth, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        row[at], row[gone] = vocabulary.merged[rank], -1
        after[at] = after[gone]
        before[after[at]] = at
        behind, ahead = before[at], at[after[at] < size]
        behind = behind[behind < size]
        at = np.concatenate([behind, ahead])
        index.add(vocabulary.ranks(row[at], row[after[at]]), at)

    left_over = row[:size] >= 0
    stops = np.r_[0, np.cumsum(left_over)[ends - 1]] * 4
    ids = row[:size][left_over].astype("<i4").tobytes()
    return [ids[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]


def gather(runs: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of an array one after the other, and where each ends.

    Run ``i`` is ``runs[starts[i]:starts[i + 1]]``.
    """
    sizes = (starts[1:] - starts[:-1])[chosen]
    ends = np.cumsum(sizes)
    return runs[np.repeat(starts[chosen] - (ends - sizes), sizes) + np.arange(sizes.sum())], ends


class Encoder:
    """Encodes batches of texts.

    A word and the single space before it have the same tokens wherever they
    stand, so most texts are cut at spaces only and each distinct word is encoded
    once. Where spaces belong to longer white space, or special tokens occur, the
    split pattern cuts the whole text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def encode_distinct(self, words: list[str], lead: str) -> list[bytes]:
        """Ids of ``lead`` plus each word, as the bytes of 32-bit integers."""
        out: list[bytes] = []
        for start in range(0, len(words), WORDS_PER_INDEX):
            split = []
            for word in words[start:start + WORDS_PER_INDEX]:
                core = word.rstrip(SIGNS)
                if core.isalpha():
                    split.append((lead + core, word[len(core):]) if len(core) < len(word) else (lead + core,))
                else:
                    split.append(WORD.findall(lead + word))
            pieces = list(dict.fromkeys(chain.from_iterable(split)))
            ids = dict(zip(pieces, encode_words(pieces, self.vocabulary)))
            out += [ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found]) for found in split]
        return out

    def encode_long_way(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts cut at special tokens and by the split pattern."""
        special = self.vocabulary.special
        cut = [[p for i, part in enumerate(self.marks.split(text) if special else [text])
                for p in ([part] if i % 2 else WORD.findall(part))] for text in texts]
        pieces = list(dict.fromkeys(p for found in cut for p in found if p not in special))
        ids = dict(zip(pieces, self.encode_distinct(pieces, "")))
        ids |= {mark: np.array([i], "<i4").tobytes() for mark, i in special.items()}
        return [np.frombuffer(b"".join([ids[p] for p in found]), "<i4") for found in cut]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of an Arrow array without nulls."""
        words = pc.split_pattern(texts, " ")
        counts = words.value_lengths().to_numpy()
        coded = words.flatten().dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ends = np.cumsum(counts, dtype=np.int64)

        # Words that are empty or end in white space touch other white space.
        tied = np.array([not w or w[-1].isspace() for w in distinct], dtype=bool)
        long_way = np.zeros(len(texts), dtype=bool)
        long_way[np.searchsorted(ends, np.flatnonzero(tied[which]), "right")] = True
        for mark in self.vocabulary.special:
            long_way |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)

        ids = self.encode_distinct(["" if t else w for w, t in zip(distinct, tied)], " ")
        starts = np.cumsum([0, *map(len, ids)]) // 4
        runs = np.frombuffer(b"".join(ids), "<i4")
        opening = [distinct[i] for i in which[ends - counts].tolist()]
        first = dict(zip(set(opening), self.encode_distinct(list(set(opening)), "")))

        out: list[np.ndarray] = []
        for row, word in enumerate(opening):
            if long_way[row]:
                out.append(np.empty(0, "<i4"))
                continue
            rest, _ = gather(runs, starts, which[ends[row] - counts[row] + 1:ends[row]])
            out.append(np.concatenate([np.frombuffer(first[word], "<i4"), rest]))
        rows = np.flatnonzero(long_way).tolist()
        for row, found in zip(rows, self.encode_long_way([texts[row].as_py() for row in rows])):
            out[row] = found
        return out


def decode_runs(ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> list[str]:
    """Texts of consecutive runs of ``ids``; ``tokens`` and ``starts`` hold the tokens' bytes."""
    said, ends = gather(tokens, starts, ids)
    stops = np.r_[0, np.r_[0, ends][np.cumsum(counts)]].tolist()
    said = said.tobytes()
    return [said[a:b].decode("utf-8", "replace") for a, b in zip(stops, stops[1:])]


def slices(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts in column ``place`` stay near ``SLICE_BYTES``, or one row."""
    ends = np.cumsum(pc.binary_length(batch.column(place)).fill_null(0).to_numpy(), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def encode_texts(texts: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replace ``text`` by its token ``ids``; all other columns are kept.

    Special tokens of the file are recognised in texts, none are added. A null or
    empty text has no ids. The vocabulary is broadcast; its size is fixed.
    """
    shared, place = texts.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path)), texts.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in (part for whole in batches for part in slices(whole, place)):
            ids = encoder.encode(batch.column(place).fill_null(""))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))
            columns = [lists if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, ["ids" if i == place else n for i, n in enumerate(batch.schema.names)])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "text" else "ids array<int>"
                       for f in texts.schema.fields)
    return texts.mapInArrow(encode, fields)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replace ``ids`` by the ``text`` they stand for; all other columns are kept.

    Special tokens are written out. Bytes that are no UTF-8 become replacement
    characters. Null ids give an empty text.
    """
    by_id = Vocabulary(vocabulary_path).tokens
    listed = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    shared = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(listed), np.uint8), np.cumsum([0, *map(len, listed)])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("ids")
            lists = batch.column(place)
            ids, counts = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
            ends = np.cumsum(counts, dtype=np.int64)
            texts, row = [], 0
            while row < len(counts):  # as many rows at a time as have AT_ONCE ids, or one
                begin = ends[row] - counts[row]
                stop = max(row + 1, int(np.searchsorted(ends, begin + AT_ONCE, "right")))
                texts += decode_runs(ids[begin:ends[stop - 1]], counts[row:stop], *shared.value)
                row = stop
            columns = [pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, ["text" if i == place else n for i, n in enumerate(batch.schema.names)])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string"
                       for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, fields)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode documents; returns counts and digests of ids and decoded texts."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary_path)
    counted = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode_ids(counted, vocabulary_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(body("text"), 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_corpus(spark, base_dir, "documents"), path)
