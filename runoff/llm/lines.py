"""Removal of lines that repeat an earlier line of the corpus, by an exact set-similarity join.

A line is the set of its lower-cased words.  Two lines match if the Jaccard similarity of
their sets reaches the threshold; the later one, by ``doc_id`` and place, is removed.

Words are ordered by rarity over the whole corpus.  Matching lines must share one of their
rarest words, their prefixes, which is the key of the join.  Sizes and positions of the
shared word, and a parity sketch of the sets, rule out most candidates; the rest is verified
on the full sets.  Lines with equal sets are one class, so frequent lines cost no pairs.

The join's input is ten times as many rows as there are lines.  They travel in packed blocks,
whose bytes compress well and which cost Spark a row each.

To remove lines, the earliest of all candidates of a line is verified first.  That settles
nearly all members of a large family of similar lines without listing its pairs; only lines
left open by a failed candidate are compared with all the others.

Links between lines are counted where the lines of one prefix word meet, with their full sets
at hand, and each pair only under its first shared word.  So no pairs are written or shuffled,
however large a family of similar lines is; only comparing them grows with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import BATCH_BYTES, Shared, documents, record_batches, saved, settings
from runoff.llm.urls import Bloom, bloom
from runoff.llm.words import line_words

SIMILARITY = 0.8
#: Words share this many counters of their frequency, which only their order depends on.
COUNTERS = 1 << 20
#: Lines that are compared in one task because of one word; more are dealt over a grid.
GROUP = 4096
#: Postings of rarer words that share one key of the shuffle.
PART = 1 << 14
#: Postings that a task compares at once, and pairs that it gathers before it keeps the earliest of each line.
PAIRS = 1 << 18
#: Words of the sets that a task compares at once, unless one prefix word has more.
SET_WORDS = 1 << 20
#: Most keys that the filters are sized for which pick the texts and lines to verify; fuller ones only pick more.
FILTER_KEYS = 1 << 22


def text_parts(batch: pa.RecordBatch, rows: int = 64) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, a few at a time, each time with the number of the first row."""
    for i in range(0, len(batch), rows):
        yield i, [t or "" for t in batch["text"].slice(i, rows).to_pylist()]


def word_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of all words of the corpus in COUNTERS shared counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in text_parts(batch):
                hashes, _ = line_words(texts)
                np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": used.astype(np.int32), "n": counts[used]})

    with settings(docs.sparkSession, BATCH_BYTES):
        totals = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int32)
    out[totals["counter"].to_numpy()] = np.minimum(totals["n"].to_numpy(), np.iinfo(np.int32).max)
    return out


class LineSets:
    """The word sets of many lines as one array of word codes, rarest first within a line.

    A code holds the word's frequency above 40 bits of its hash.
    """

    def __init__(self, hashes: np.ndarray, line: np.ndarray, frequency: np.ndarray) -> None:
        often = np.minimum(frequency[(hashes % np.uint64(COUNTERS)).astype(np.int64)], (1 << 23) - 1).astype(np.uint64)
        code = often << np.uint64(40) | hashes >> np.uint64(24)
        order = np.argsort(code)
        # Few lines have small numbers, which sort faster.
        order = order[np.argsort(line[order].astype(np.min_scalar_type(int(line.max(initial=0)))), kind="stable")]
        code, line = code[order], line[order]
        new = np.r_[True, (code[1:] != code[:-1]) | (line[1:] != line[:-1])][: len(code)]
        self.codes, self.line = code[new], line[new]
        self.starts = np.flatnonzero(np.r_[True, self.line[1:] != self.line[:-1]][: len(self.line)])
        self.sizes = np.diff(np.r_[self.starts, len(self.line)])
        mixed = (self.codes ^ self.codes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        if len(self.starts):
            self.set_hash = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), self.starts).view(np.int64)
            self.sketch = np.bitwise_xor.reduceat(np.uint64(1) << (mixed & np.uint64(63)), self.starts).view(np.int64)


def line_sets(batch: pa.RecordBatch, frequency: np.ndarray) -> Iterator[tuple[LineSets, np.ndarray, np.ndarray]]:
    """Sets of all lines with words, with the row and line number of each, a few documents at a time."""
    for i, texts in text_parts(batch):
        hashes, line = line_words(texts)
        if len(hashes):
            sets = LineSets(hashes, line, frequency)
            lines = np.array([t.count("\n") + 1 for t in texts])
            own = sets.line[sets.starts]
            row = np.repeat(np.arange(len(texts)), lines)[own]
            yield sets, row + i, own - (np.cumsum(lines) - lines)[row]


IDENTITY = ["set_hash", "size", "sketch"]
#: Bytes of a word in a prefix: its hash, whose lowest bit tells whether the word is frequent.
WORD_BYTES = 5


def packed_words(codes: np.ndarray) -> np.ndarray:
    """The bytes of a prefix's words; a word that the corpus holds once is in no other line and becomes 0."""
    often = codes >> np.uint64(40)
    words = codes & np.uint64((1 << 40) - 2) | (often > GROUP)
    return np.where(often > 1, words, np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]


def unpacked_words(data: bytes) -> np.ndarray:
    words = np.zeros((len(data) // WORD_BYTES, 8), np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, WORD_BYTES)
    return words.view(np.uint64).ravel()


def described_lines(docs: DataFrame, frequency: Shared, similarity: float) -> DataFrame:
    """Every line with words: its place, IDENTITY and ``prefix`` of rarest words.

    A text without words has one row, whose ``line`` is NULL.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text_hash = (np.array(batch[c].to_pylist(), object) for c in ("doc_id", "text_hash"))
            wordless = np.ones(len(batch), bool)
            for sets, row, number in line_sets(batch, frequency.value):
                wordless[row] = False
                shared = np.ceil(similarity * sets.sizes - 1e-9).astype(np.int64)
                rank = np.arange(len(sets.codes)) - np.repeat(sets.starts, sets.sizes)
                in_prefix = rank < np.repeat(sets.sizes - shared + 1, sets.sizes)
                ends = WORD_BYTES * np.r_[0, np.cumsum(sets.sizes - shared + 1)]
                words = packed_words(sets.codes[in_prefix]).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "set_hash": sets.set_hash, "size": sets.sizes.astype(np.int32), "sketch": sets.sketch,
                    "doc_id": pa.array(doc_id[row], pa.int64()), "text_hash": pa.array(text_hash[row], pa.int64()), "line": number.astype(np.int32),
                    "prefix": pa.Array.from_buffers(pa.binary(), len(sets.sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words)]),
                })
            places = {"doc_id": pa.array(doc_id[wordless], pa.int64()), "text_hash": pa.array(text_hash[wordless], pa.int64())}
            yield pa.RecordBatch.from_pydict({f.name: places.get(f.name, pa.nulls(int(wordless.sum()), f.type)) for f in columns})

    columns = pa.schema({
        "set_hash": pa.int64(), "size": pa.int32(), "sketch": pa.int64(),
        "doc_id": pa.int64(), "text_hash": pa.int64(), "line": pa.int32(), "prefix": pa.binary(),
    })
    schema = "set_hash long, size int, sketch long, doc_id long, text_hash long, line int, prefix binary"
    return docs.mapInArrow(describe, schema)


def line_classes(described: DataFrame) -> DataFrame:
    """One row per distinct word set: ``id``, IDENTITY, the number of ``copies``, its first line and that line's ``prefix``."""
    first = F.min(F.struct("doc_id", "text_hash", "line", "prefix")).alias("first")
    classes = described.where("line is not null").groupBy(*IDENTITY).agg(first, F.count("*").alias("copies"))
    return classes.select(*IDENTITY, "copies", "first.*").withColumn("id", F.xxhash64(*IDENTITY))


#: A line class under one word of its prefix.
POSTING = np.dtype([
    ("word", "u8"), ("prior", "u8"), ("id", "i8"), ("sketch", "u8"), ("doc_id", "i8"), ("line", "i4"), ("size", "i4"), ("place", "i4"), ("wanted", "?"),
])


def packed(rows: np.ndarray) -> bytes:
    """Postings as bytes: the first byte of each, then the second of each, and so on, so that empty ones compress."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.array(np.frombuffer(data, np.uint8).reshape(POSTING.itemsize, -1).T, order="C").view(POSTING).ravel()


@dataclass
class OpenLines:
    """Filters of the ``id`` of lines that still need a comparison, and of the words of their prefixes."""

    ids: Bloom
    words: Bloom


def open_filters(classes: DataFrame, open_lines: DataFrame) -> OpenLines:
    """The filters of ``open_lines``, so that no join has to mark them among all lines."""
    ids = bloom(open_lines.select(F.col("id").alias("a"), F.col("id").alias("b")), min(FILTER_KEYS, max(1, open_lines.count())), 0.01, 1)
    shared = Shared(classes.sparkSession, ids)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["id"].to_numpy()
            found = np.unique(unpacked_words(b"".join(batch["prefix"].filter(pa.array(shared.value.has(own, own))).to_pylist()))).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": found, "b": found})

    # Distinct words also keep the two Python functions in separate tasks, so that no task holds both in memory.
    return OpenLines(ids, bloom(classes.select("id", "prefix").mapInArrow(words, "a long, b long").distinct(), FILTER_KEYS, 0.01, 1))


def postings(classes: DataFrame, frequent: bool, parts: int = 1, wanted: Shared | None = None, ordered: bool = True) -> DataFrame:
    """``key, n, block``: packed blocks of ``n`` postings, of the ``frequent`` words or of the others.

    The key is the word if it is frequent; the others are dealt out by word to ``parts`` keys.
    ``wanted`` shares the :class:`OpenLines` to find candidates for, by default all lines; words
    that none of them holds are left out.  Only ``ordered`` postings tell where their lines stand.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["prefix"].to_pylist()
            words, counts = unpacked_words(b"".join(prefixes)), np.array([len(p) // WORD_BYTES for p in prefixes], np.int64)
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = np.flatnonzero((words != 0) & ((words & np.uint64(1)) == frequent))
            ids, is_wanted = batch["id"].to_numpy(), np.ones(len(batch), bool)
            if wanted is not None:
                own, is_wanted = own[wanted.value.words.has(words[own], words[own])], wanted.value.ids.has(ids, ids)
            key = (words[own] if frequent else (words[own] >> np.uint64(1)) % np.uint64(parts)).astype(np.int64)
            by = np.argsort(key, kind="stable")
            own, key = own[by], key[by]
            line = np.repeat(np.arange(len(counts)), counts)[own]
            rows = np.zeros(len(own), POSTING)
            rows["word"], rows["place"], rows["wanted"] = words[own], place[own], is_wanted[line]
            rows["prior"] = np.where(place[own] > 0, words[own - 1], np.uint64(0))
            for name in ("id", "sketch", "size", "line")[: 4 if ordered else 3]:
                rows[name] = batch[name].to_numpy(zero_copy_only=False)[line]
            if ordered:
                rows["doc_id"] = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[line]
            new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            since = np.arange(len(key)) - np.repeat(new, np.diff(np.r_[new, len(key)]))
            starts = np.flatnonzero(since % max(1, GROUP // 8) == 0)
            ends = np.r_[starts[1:], len(key)][: len(starts)]
            yield from record_batches(key=key[starts], n=ends - starts, block=[packed(rows[i:j]) for i, j in zip(starts, ends)])

    return classes.select("id", "sketch", "doc_id", "line", "size", "prefix").mapInArrow(pack, "key long, n long, block binary")


def cells(rows: DataFrame, chunks: Column, own: Column) -> DataFrame:
    """``rows`` once per ``cell`` that they belong to: those of a frequent word are dealt into ``chunks``, and every two chunks meet in one cell."""
    return rows.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(F.least(c, own).alias("a"), F.greatest(c, own).alias("b")))))


def matched_postings(
    classes: DataFrame, similarity: float, open_lines: DataFrame | None, ordered: bool, pick: Callable[[np.ndarray, Iterator], pa.RecordBatch], schema: str
) -> DataFrame:
    """What ``pick`` makes of postings and the pairs of their numbers that may match, a part of the words at a time.

    ``open_lines`` lists the ``id`` of the lines to find candidates for, by default all; a few others may come with them.
    """
    wanted = None if open_lines is None else Shared(classes.sparkSession, open_filters(classes, open_lines))
    total = classes.agg(F.sum(F.length("prefix"))).first()[0] or 0
    rare = postings(classes, False, 1 + total // (WORD_BYTES * PART), wanted, ordered).select("key", "block")
    often = postings(classes, True, wanted=wanted, ordered=ordered)
    held = often.groupBy("key").agg(F.ceil(F.sum("n") / GROUP).cast("int").alias("chunks"))
    often = often.join(saved(held.where("chunks > 1"), "frequent-words"), "key", "left")
    chunks = F.coalesce("chunks", F.lit(1))
    often = cells(often, chunks, F.pmod(F.xxhash64("block"), chunks).cast("int")).select(F.xxhash64("key", "cell").alias("key"), "block")
    least = similarity / (1 + similarity)

    def match(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word, prior, ids, sketch, size, place, wanted = (np.ascontiguousarray(rows[c]) for c in ("word", "prior", "id", "sketch", "size", "place", "wanted"))
        at, shift = np.arange(len(rows)), 0
        while len(at):
            shift += 1
            at = at[at + shift < len(rows)]
            at = at[(word[at] == word[at + shift]) & (size[at] >= similarity * size[at + shift] - 1e-9)]
            a, b = at, at + shift
            needed = np.ceil(least * (size[a] + size[b]) - 1e-9)
            apart = np.bitwise_count(sketch[a] ^ sketch[b])
            fits = (np.minimum(size[a] - place[a], size[b] - place[b]) >= needed) & (size[a] + size[b] - apart >= 2 * needed)
            # Lines that share the word before this one meet there.
            fits &= ((prior[a] != prior[b]) | (prior[a] == 0)) & (wanted[a] | wanted[b]) & (ids[a] != ids[b])
            yield a[fits], b[fits]

    def match_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole keys at a time, from blocks sorted by key."""

        def picked() -> pa.RecordBatch:
            rows = np.concatenate(gathered)
            rows = rows[np.lexsort((rows["size"], rows["word"]))]
            return pick(rows, match(rows))

        gathered: list[np.ndarray] = []
        size, last = 0, None
        for batch in batches:
            for key, block in zip(batch["key"].to_pylist(), batch["block"]):
                if key != last and size > PAIRS:
                    yield picked()
                    gathered, size = [], 0
                rows = unpacked(block.as_buffer())
                # Cells of one frequent word stay apart.
                rows["word"] |= np.uint64((key & 0xFFFFFF) << 40)
                gathered.append(rows)
                size, last = size + len(rows), key
        if gathered:
            yield picked()

    return rare.unionByName(often).repartition("key").sortWithinPartitions("key").mapInArrow(match_stream, schema)


def earliest_candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``later, earlier, more`` of classes that may match, by their ``id``.

    A class comes with the earliest candidate that each of its prefix words gives; ``more``
    tells whether there were others.
    """

    def earliest(rows: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        order = np.empty(len(rows), np.int64)
        order[np.lexsort((rows["id"], rows["line"], rows["doc_id"]))] = np.arange(len(rows))
        # Of each later line only the first candidate and their number stay, so large families take no memory.
        first, times = np.full(len(rows), len(rows)), np.zeros(len(rows), np.int64)
        for a, b in pairs:
            late = order[a] > order[b]
            later, earlier = np.where(late, a, b), np.where(late, b, a)
            np.minimum.at(first, later, order[earlier])
            times += np.bincount(later, minlength=len(rows))
        later, at = np.flatnonzero(times), np.argsort(order)
        return pa.RecordBatch.from_pydict({"later": rows["id"][later], "earlier": rows["id"][at[first[later]]], "more": times[later] > 1})

    found = matched_postings(classes, similarity, None, True, earliest, "later long, earlier long, more boolean")
    return found.groupBy("later", "earlier").agg(F.max("more").alias("more"))


def meeting_words(classes: DataFrame, similarity: float, open_lines: DataFrame | None = None) -> DataFrame:
    """``id, word``: the prefix words under which a class has candidates, for ``open_lines`` or all and the candidates alike."""

    def met(rows: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        has = np.zeros(len(rows), bool)
        for a, b in pairs:
            has[a] = has[b] = True
        return pa.RecordBatch.from_pydict({"id": rows["id"][has], "word": (rows["word"][has] & np.uint64((1 << 40) - 1)).view(np.int64)})

    return matched_postings(classes, similarity, open_lines, False, met, "id long, word long").distinct()


def word_sets(ids: DataFrame, classes: DataFrame, docs: DataFrame, frequency: Shared) -> DataFrame:
    """The classes ``id, size, sketch, doc_id, line`` of ``ids`` with ``words``, their sets without words that the corpus holds once."""
    named = saved(classes.join(ids, "id", "left_semi").select("id", *IDENTITY, "text_hash", "doc_id", "line"), "lines-to-verify")
    size = min(FILTER_KEYS, max(1, named.count()))
    in_texts = Shared(docs.sparkSession, bloom(named.select(F.col("text_hash").alias("a"), F.col("text_hash").alias("b")), size, 0.01, 1))
    wanted = Shared(docs.sparkSession, bloom(named.select(F.col("set_hash").alias("a"), F.col("sketch").alias("b")), size, 0.01, 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text_hash"].to_numpy()
            for sets, _, _ in line_sets(batch.filter(pa.array(in_texts.value.has(texts, texts))), frequency.value):
                keep = wanted.value.has(sets.set_hash, sets.sketch)
                _, first = np.unique(sets.set_hash[keep], return_index=True)
                own = np.flatnonzero(keep)[first]
                words = [packed_words(sets.codes[sets.starts[i] : sets.starts[i] + sets.sizes[i]]) for i in own]
                yield from record_batches(
                    set_hash=sets.set_hash[own].tolist(), size=pa.array(sets.sizes[own], pa.int32()), sketch=sets.sketch[own].tolist(),
                    words=[w[w.any(axis=1)].tobytes() for w in words],
                )

    found = docs.mapInArrow(read, "set_hash long, size int, sketch long, words binary").join(named.drop("text_hash"), IDENTITY)
    return saved(found.dropDuplicates(["id"]).select("id", "size", "sketch", "doc_id", "line", "words"), "line-sets")


class SharedWords:
    """The word sets of several lines, to count what two of them share."""

    def __init__(self, sets: list[bytes]) -> None:
        self.words = unpacked_words(b"".join(sets))
        self.sizes = np.array([len(s) // WORD_BYTES for s in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        known, self.number = np.unique(self.words, return_inverse=True)
        self.known = len(known)
        self.table = np.sort(np.repeat(np.arange(len(sets)), self.sizes) * self.known + self.number)

    def count(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words each line of ``a`` shares with that of ``b``, and the rarest of them; there must be one."""
        sizes = self.sizes[a]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[a] - first, sizes)
        sought = np.repeat(b, sizes) * self.known + self.number[at]
        found = self.table[np.minimum(np.searchsorted(self.table, sought), len(self.table) - 1)] == sought
        rarest = np.minimum.reduceat(np.where(found, at, len(self.words) - 1), first)
        return np.add.reduceat(found.astype(np.int64), first), self.words[rarest]


def line_links(classes: DataFrame, docs: DataFrame, frequency: Shared, similarity: float, open_lines: DataFrame | None = None) -> DataFrame:
    """``id, links, repeats`` of the classes that match others: how many, and whether an earlier one is among them.

    With ``open_lines`` only what is said of those is complete.
    """
    words = saved(meeting_words(classes, similarity, open_lines), "meeting-words")
    sets = word_sets(words.select("id").distinct(), classes, docs, frequency)
    held = saved(words.groupBy("word").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("chunks")).where("chunks > 1"), "frequent-words")
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = words.join(held, "word", "left").withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
    placed = cells(dealt, chunks, F.col("chunk")).select("id", "word", "chunk", F.xxhash64("word", "cell").alias("key"), (F.col("cell.a") != F.col("cell.b")).alias("mixed"))

    def count(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(np.lexsort((rows["size"].to_numpy(), rows["key"].to_numpy())))
        key, word, size, sketch, chunk, mixed, ids, line = (rows[c].to_numpy() for c in ("key", "word", "size", "sketch", "chunk", "mixed", "id", "line"))
        sketch = sketch.view(np.uint64)
        doc_id = rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy() if rows["doc_id"].null_count else rows["doc_id"].to_numpy()
        order = np.empty(len(rows), np.int64)
        order[np.lexsort((ids, line, doc_id))] = np.arange(len(rows))
        sets, links, repeats = SharedWords(rows["words"].to_pylist()), np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
        at, shift = np.arange(len(rows)), 0
        while len(at):
            shift += 1
            at = at[at + shift < len(rows)]
            at = at[(key[at] == key[at + shift]) & (size[at] >= similarity * size[at + shift] - 1e-9)]
            both = size[at] + size[at + shift]
            close = both - np.bitwise_count(sketch[at] ^ sketch[at + shift]) >= 2 * np.ceil(similarity / (1 + similarity) * both - 1e-9)
            a = at[close & ~(mixed[at] & (chunk[at] == chunk[at + shift]))]
            if len(a):
                b = a + shift
                shared, rarest = sets.count(a, b)
                similar = (shared >= similarity * (size[a] + size[b] - shared) - 1e-9) & (rarest.view(np.int64) == word[a])
                a, b = a[similar], b[similar]
                links[a] += 1
                links[b] += 1
                repeats[np.where(order[a] > order[b], a, b)] = True
        own = links > 0
        return pa.RecordBatch.from_pydict({"id": ids[own], "links": links[own], "repeats": repeats[own]})

    def count_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole keys at a time, from rows sorted by key."""
        gathered: list[pa.RecordBatch] = []
        held, last = 0, None
        for batch in batches:
            key = batch["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            ends = np.cumsum(batch["size"].to_numpy(), dtype=np.int64)
            begin = 0
            for start in starts.tolist():
                before = int(ends[start - 1]) if start else 0
                if key[start] != last and held + before - (int(ends[begin - 1]) if begin else 0) > SET_WORDS:
                    yield count(pa.Table.from_batches([*gathered, batch.slice(begin, start - begin)]))
                    gathered, held, begin = [], 0, start
                last = key[start]
            if len(key):
                gathered.append(batch.slice(begin))
                held += int(ends[-1]) - (int(ends[begin - 1]) if begin else 0)
        if gathered:
            yield count(pa.Table.from_batches(gathered))

    found = placed.join(sets, "id").repartition("key").sortWithinPartitions("key").mapInArrow(count_stream, "id long, links long, repeats boolean")
    return saved(found.groupBy("id").agg(F.sum("links").alias("links"), F.max("repeats").alias("repeats")), "line-links")


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, frequency: Shared, similarity: float) -> DataFrame:
    """``pairs`` with ``similar``, whether the full word sets of both classes reach the similarity."""
    sets = word_sets(pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct(), classes, docs, frequency)
    later, earlier = (sets.select(F.col("id").alias(side), F.struct("size", "words").alias(name)) for side, name in (("later", "x"), ("earlier", "y")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                x, y = part["x"], part["y"]
                n, size = np.arange(len(part)), x.field("size").to_numpy() + y.field("size").to_numpy()
                shared, _ = SharedWords(x.field("words").to_pylist() + y.field("words").to_pylist()).count(n, n + len(part))
                yield pa.RecordBatch.from_arrays([part["later"], part["earlier"], part["more"], pa.array(shared >= similarity * (size - shared) - 1e-9)], ["later", "earlier", "more", "similar"])

    return pairs.join(later, "later").join(earlier, "earlier").mapInArrow(compare, "later long, earlier long, more boolean, similar boolean")


def with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), "text")


def first_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, line`` of every line with words that matches no earlier line."""
    keyed = with_text_hash(docs)
    frequency = Shared(docs.sparkSession, word_counts(keyed))
    classes = saved(line_classes(described_lines(keyed, frequency, similarity)), "line-classes")
    pairs = saved(earliest_candidates(classes, similarity), "line-candidates")
    checked = saved(verified(pairs, classes, keyed, frequency, similarity), "line-matches")
    removed = checked.where("similar").select(F.col("later").alias("id"))
    still_open = checked.groupBy(F.col("later").alias("id")).agg(F.max("similar").alias("similar"), F.max("more").alias("more")).where("more and not similar")
    still_open = saved(still_open.select("id"), "open-lines")
    if not still_open.isEmpty():
        removed = removed.unionByName(line_links(classes, keyed, frequency, similarity, still_open).where("repeats").select("id"))
    return classes.join(removed.distinct(), "id", "left_anti").select("doc_id", "text_hash", "line")


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def kept_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, kept``: the numbers of the lines with words that stay, for documents that keep any."""
    return first_lines(docs, similarity).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("line")).alias("kept"))


def deduplicate_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that match an earlier one, in the same columns.

    Lines without words stay, except that a document which loses all lines with words is left
    out; one that had none from the start, or a NULL text, is kept as it is.  Rows that repeat
    ``doc_id`` and text are one document and keep the same lines.
    """
    kept = kept_lines(docs, similarity).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("kept").alias("_kept"))
    joined = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_hash() == F.col("_hash")), "left")

    @F.pandas_udf("string")
    def stays(texts: pd.Series, kept: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, kept):
            if numbers is not None:
                own = set(numbers.tolist())
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i in own or not x.strip())
            out.append(text)
        return pd.Series(out, dtype=object)

    wordless = F.col("text").isNull() | ~F.col("text").rlike(r"(?U)[^\s\x1c-\x1f]")
    return joined.where(F.col("_kept").isNotNull() | wordless).withColumn("text", stays("text", "_kept")).select(docs.columns)


def linked_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, kept, lines``: one row per document, with the links of all its lines.

    ``lines`` has the number ``line`` of each line with words, its ``class_id``, which lines
    of equal word sets share, and ``links``, the number of other classes that match it.
    ``kept`` are the numbers of the lines that match no earlier line.  Both are empty for a
    text without words.  Rows that repeat ``doc_id`` and text are one document.
    """
    keyed = with_text_hash(docs)
    frequency = Shared(docs.sparkSession, word_counts(keyed))
    described = saved(described_lines(keyed, frequency, similarity), "described-lines")
    classes = saved(line_classes(described), "line-classes")
    links = line_links(classes, keyed, frequency, similarity)
    first = F.struct("doc_id", "text_hash", "line")
    # A line that has neither copies nor links stays, and needs no look at its class.
    known = classes.select("id", "copies", first.alias("first")).join(links, "id", "left").where("copies > 1 or links > 0").drop("copies")
    own = described.select("doc_id", "text_hash", "line", F.when(F.col("line").isNotNull(), F.xxhash64(*IDENTITY)).alias("id"))
    line = F.struct("line", F.col("id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    stays = ~F.coalesce("repeats", F.lit(False)) & (F.col("first").isNull() | first.eqNullSafe(F.col("first")))
    return own.join(known, "id", "left").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.when(stays & F.col("line").isNotNull(), F.col("line")))).alias("kept"),
        F.sort_array(F.collect_set(F.when(F.col("line").isNotNull(), line))).alias("lines"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` with the classes and links of its lines, and the numbers of those that no earlier line repeats."""
    return linked_lines(documents(spark, tables_dir))
