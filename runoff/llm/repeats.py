"""Removal of long repeated byte strings with enhanced suffix arrays.

The suffixes that matter are those at anchors: of any LENGTH bytes the position whose next
CORE bytes have the smallest hash.  Equal strings of LENGTH bytes hold the same anchor, so
all suffixes that can share a long repeat start with the same core, which is one subtree of
the corpus's suffix array and the key it is distributed by.

The context of an anchor is all strings of LENGTH bytes whose anchor it is.  Most repeats show in
equal contexts, which are told by their hashes; text travels only for one suffix of each
context that shares its core with a different one.

Each subtree is sorted and its common-prefix intervals are found with a stack.  An interval
is a repeat to the right of the anchor; how far its members agree to the left tells which of
them extend it, and so the maximal repeats with all their occurrences.

A subtree with very many suffixes is split by longer common strings first: strings with the
anchor in their first half share more bytes to its right, those with it in the second half
more to its left.  Suffixes that agree on everything in reach are settled by counting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import Shared, documents, record_batches, saved
from runoff.llm.urls import Bloom, bloom

LENGTH = 400
CORE = 64
REACH = LENGTH - CORE
#: Suffixes that one suffix array holds; larger subtrees are split.
SUBTREE = 1000
#: Most anchors that the filter of repeated ones is sized for; a fuller filter only passes more.
FILTER_KEYS = 1 << 24


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, the hashes of their cores, and where their contexts start and end."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    mixed = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    for width in (8, 16, 32):
        mixed ^= mixed >> np.uint64(32)
        mixed = mixed[:-width] * np.uint64(0xD6E8FEB86659FD93) + mixed[width:]
    mixed ^= mixed >> np.uint64(29)
    # The position in the lower half makes the first of equal hashes the smallest.
    order = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)
    window = REACH + 1
    padded = np.full(-(-len(order) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(order)] = order
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(order) - REACH], ahead[REACH : len(order)])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, mixed[at].view(np.int64), first, np.r_[first[1:], len(least)] - 1 + LENGTH


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    low = 0
    while most - low > 1:
        middle = (low + most) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            most = middle
    return low


def intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals ``depth, first, last`` of a suffix array, inner ones first.

    ``lcp[i]`` is what suffix ``i`` shares with the one before it; ``lcp[0]`` is not used.
    """
    stack = [(0, 0)]
    for i in range(1, len(lcp) + 1):
        depth, first = lcp[i] if i < len(lcp) else -1, i - 1
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            if top or i == len(lcp):
                yield top, first, i - 1
        if i < len(lcp) and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(
    left: Sequence[bytes], right: Sequence[bytes], length: int = LENGTH, settled: Sequence[bool] | None = None
) -> Iterator[tuple[int, int, list[int]]]:
    """Repeats of at least ``length`` bytes around an anchor: bytes before it, bytes after, and occurrences.

    ``right`` starts at the anchor, ``left`` goes backwards from it.  Repeats that only
    ``settled`` suffixes take part in may be left out.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    unsettled = np.cumsum([0, *(not (settled and settled[x]) for x in order)]).tolist()
    rank = {x: n for n, x in enumerate(sorted(order, key=left.__getitem__))}
    for depth, first, last in intervals([0, *(common(right[a], right[b]) for a, b in zip(order, order[1:]))]):
        if depth + REACH < length or unsettled[first] == unsettled[last + 1]:
            continue
        # Members with different bytes further left split the repeat into intervals of their own.
        members = sorted(order[first : last + 1], key=rank.__getitem__)
        shared = [0, *(common(left[a], left[b]) for a, b in zip(members, members[1:]))]
        if min(shared[1:]) == max(shared[1:]):
            if shared[1] + depth >= length:
                yield shared[1], depth, members
            continue
        for back, a, b in intervals(shared):
            if back + depth >= length:
                yield back, depth, members[a : b + 1]


def text_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches a few rows at a time, so that few texts are unpacked at once."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def picked(docs: DataFrame, keys: DataFrame, read: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """What ``read`` returns for each text whose anchors may be among ``keys``, hashes of one column.

    ``read`` takes the filter of the keys, a text and its hash.  Copies of a text in other tasks give the same rows again.
    """
    keys = keys.toDF("a").withColumn("b", F.col("a"))
    wanted = Shared(docs.sparkSession, bloom(keys, min(FILTER_KEYS, max(1, keys.count())), 0.01, 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            for text_hash, text in dict(zip(part["text_hash"].to_pylist(), part["text"].to_pylist())).items():
                yield from record_batches(**read(wanted.value, (text or "").encode(), text_hash))

    return docs.mapInArrow(find, schema)


def anchor_ids(text_hash: int, at: np.ndarray) -> np.ndarray:
    """A hash for each place in the corpus."""
    mixed = (at.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(text_hash % (1 << 64))
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def surroundings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spans ``text_hash, start, end`` of repeated contexts, and the suffixes that need a closer look.

    Suffixes are ``id, text_hash, at, core, left, right, settled``, one for each context whose
    core has several; ``settled`` ones stand for a repeated context.
    """

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            found = [(anchors((t or "").encode())[:2], h) for t, h in zip(part["text"].to_pylist(), part["text_hash"].to_pylist())]
            none = np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({
                "id": np.concatenate([none, *(anchor_ids(h, at) for (at, _), h in found)]), "core": np.concatenate([none, *(core for (_, core), _ in found)])
            })

    def places(wanted: Bloom, data: bytes, text_hash: int) -> dict[str, list]:
        at, core, start, end = anchors(data)
        keep = wanted.has(core, core)
        at, core, start, end = (x[keep] for x in (at, core, start, end))
        context = [xxhash.xxh3_64_intdigest(data[a:b], i - a) - (1 << 63) for i, a, b in zip(at.tolist(), start.tolist(), end.tolist())]
        return {"text_hash": [text_hash] * len(at), "id": anchor_ids(text_hash, at), "core": core, "context": context, "start": start, "end": end}

    def suffixes(wanted: Bloom, data: bytes, text_hash: int) -> dict[str, list]:
        at, core, start, end = anchors(data)
        ids = anchor_ids(text_hash, at)
        keep = wanted.has(ids, ids)
        at, core, ids = at[keep], core[keep], ids[keep]
        sides = [(data[a:i][::-1], data[i:b]) for i, a, b in zip(at.tolist(), start[keep].tolist(), end[keep].tolist())]
        return {"id": ids, "text_hash": [text_hash] * len(at), "at": at, "core": core, "left": [x for x, _ in sides], "right": [x for _, x in sides]}

    several = (F.min("id") != F.max("id")).alias("several")
    repeated = saved(docs.mapInArrow(cores, "id long, core long").groupBy("core").agg(several).where("several").select("core"), "repeated-anchors")
    found = saved(picked(docs, repeated, places, "text_hash long, id long, core long, context long, start long, end long"), "anchor-contexts")
    contexts = saved(found.groupBy("core", "context").agg(F.min("id").alias("id"), several), "contexts")
    # What is joined here grows with the corpus, so it is never broadcast.
    whole = found.join(contexts.where("several").select("core", "context").hint("merge"), ["core", "context"], "left_semi").select("text_hash", "start", "end")
    mixed = contexts.groupBy("core").agg((F.count("*") > 1).alias("mixed")).where("mixed").select("core")
    open_ones = saved(contexts.join(mixed, "core", "left_semi").select("id", F.col("several").alias("settled")), "open-contexts")
    rows = picked(docs, open_ones.select("id"), suffixes, "id long, text_hash long, at long, core long, left binary, right binary")
    one_each = rows.join(open_ones.hint("merge"), "id").groupBy("id").agg(*[F.first(c).alias(c) for c in ("text_hash", "at", "core", "left", "right", "settled")])
    return whole, one_each


def spans(suffixes: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """``text_hash, start, end`` of all bytes in strings of LENGTH bytes that start at more than one place."""

    def scan(suffixes: list[tuple[bytes, bytes]], settled: list[bool]) -> list[tuple[int, int]]:
        """Bytes before and after the anchor that repeats cover, for each suffix of one subtree.

        All repeats of a suffix hold its anchor, so together they cover one range.
        """
        times = Counter(suffixes) + Counter(x for x, done in zip(suffixes, settled) if done)
        before, after = ([len(x[i]) if n > 1 and len(x[0]) + len(x[1]) >= LENGTH else 0 for x, n in times.items()] for i in (0, 1))
        left, right = zip(*times)
        for back, depth, members in maximal_repeats(left, right, settled=[n > 0 for n in after]):
            for x in members:
                before[x], after[x] = max(before[x], back), max(after[x], depth)
        found = dict(zip(times, zip(before, after)))
        return [found[x] for x in suffixes]

    def scan_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole subtrees at a time, from rows sorted by key."""
        rest = None
        for batch in batches:
            rest = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            key = rest["key"].to_numpy()
            whole = int(np.argmax(key == key[-1])) if len(key) else 0
            yield from ranges(rest.slice(0, whole))
            rest = rest.slice(whole)
        if rest is not None:
            yield from ranges(rest)

    def ranges(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, settled, suffixes = rows["key"].to_numpy(), rows["settled"].to_pylist(), list(zip(rows["left"].to_pylist(), rows["right"].to_pylist()))
        bounds = [*np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)]).tolist(), len(key)]
        covered = [x for a, b in zip(bounds, bounds[1:]) for x in (scan(suffixes[a:b], settled[a:b]) if b - a > 1 else [(0, 0)])]
        before, after = np.array(covered, np.int64).reshape(-1, 2).T
        found, at = after > 0, rows["at"].to_numpy()
        yield pa.RecordBatch.from_pydict({"text_hash": rows["text_hash"].to_numpy()[found], "start": (at - before)[found], "end": (at + after)[found]})

    # Strings with the anchor ``low`` to ``high`` bytes after their start.
    rows = suffixes.withColumns({"key": F.col("core"), "low": F.lit(0), "high": F.lit(REACH)})
    out = []
    while True:
        large = saved(rows.groupBy("key").count().where(F.col("count") > subtree).select("key"), "large-subtrees")
        small = rows.join(large, "key", "left_anti").select("key", "text_hash", "at", "left", "right", "settled")
        out.append(saved(small.repartition("key").sortWithinPartitions("key").mapInArrow(scan_stream, "text_hash long, start long, end long"), "repeat-spans"))
        if large.isEmpty():
            break
        rows = saved(rows.join(large, "key", "left_semi").withColumn("all", F.xxhash64("key", "left", "right")), "large-subtree-suffixes")
        same = saved(rows.groupBy("all").agg(F.count("*").alias("n"), F.min("id").alias("one")).where("n > 1"), "equal-suffixes")
        equal = rows.join(same, "all")
        reach = (F.length("left") + F.length("right")) >= LENGTH
        out.append(saved(equal.where(reach).select("text_hash", (F.col("at") - F.length("left")).alias("start"), (F.col("at") + F.length("right")).alias("end")), "repeat-spans"))
        one_each = rows.join(same, "all", "left_anti").unionByName(equal.where("id = one").select(rows.columns)).where("low < high")
        middle = F.expr("(low + high) div 2")
        halves = F.explode(F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("high").alias("b"))))
        parts = one_each.withColumn("half", halves).withColumns({"low": F.col("half.a").cast("int"), "high": F.col("half.b").cast("int")}).drop("half", "all")
        cut = parts.withColumns({"left": F.expr("substring(left, 1, high)"), "right": F.expr(f"substring(right, 1, {LENGTH} - low)")})
        inside = cut.where(f"length(left) >= low and length(right) >= {LENGTH} - high")
        rows = inside.withColumn("key", F.expr(f"xxhash64(core, low, high, substring(left, 1, low), substring(right, 1, {LENGTH} - high))"))
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found


def removable(docs: DataFrame) -> DataFrame:
    """``text_hash, spans``: per text with repeated strings, their joined byte ranges ``start, end``."""
    keyed = docs.select("text", F.xxhash64("text").alias("text_hash"))
    copies = keyed.groupBy("text_hash").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end"))
    whole = copies.where(f"n > 1 and end >= {LENGTH}").select("text_hash", F.lit(0).cast("long").alias("start"), F.col("end").cast("long"))
    contexts, suffixes = surroundings(keyed)
    found = spans(saved(suffixes, "anchored-suffixes")).unionByName(contexts).unionByName(whole)

    @F.pandas_udf("array<struct<start long, end long>>")
    def joined(lists: pd.Series) -> pd.Series:
        out = []
        for ranges in lists:
            merged: list[dict] = []
            for x in sorted(ranges, key=lambda x: x["start"]):
                if merged and x["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], x["end"])
                else:
                    merged.append({"start": x["start"], "end": x["end"]})
            out.append(merged)
        return pd.Series(out)

    return found.groupBy("text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumn("spans", joined("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` removed from each ``text`` and ``kept``, the remaining bytes.

    Every byte goes that a string of LENGTH bytes covers which also starts anywhere else in
    the corpus, the same text included; so all copies of a repeat go, the first one too.
    Rows with equal texts are copies of each other.  A NULL text is empty.  ``kept`` need not
    be valid UTF-8.  Columns of these names in ``docs`` are replaced.
    """
    ranges = saved(removable(docs), "removable-spans").select(F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))

    @F.arrow_udf("binary")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data, at, parts = text.as_buffer() or b"", 0, []
            for x in own.as_py() or ():
                parts.append(data[at : x["start"]])
                at = x["end"]
            out.append(b"".join([*parts, data[at:]]))
        return pa.array(out, pa.binary())

    joined = docs.join(ranges.hint("merge"), F.xxhash64("text") == F.col("_hash"), "left")
    return joined.withColumns({"spans": F.coalesce("_spans", F.array().cast("array<struct<start long, end long>>")), "kept": rest("text", "_spans")}).drop("_hash", "_spans")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 400 bytes cost each row of ``documents``, with a digest of the rest."""
    cleaned = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
