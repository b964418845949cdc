"""Packing of similar documents into common training sequences along a Hilbert curve.

Each document's tokens are hashed into a vector, the vector is projected to a few
dimensions, and the place of that point on a Hilbert curve orders the corpus.  Documents
that follow each other on the curve fill the sequences without gaps.  Only narrow rows are
sorted; the token ids move at most once.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.llm.packing import CAPACITY, TEXTS_AT_ONCE, Encoder, read_vocabulary
from runoff.llm.tables import Shared, documents, saved

END_OF_TEXT = 2
#: Buckets of a hashed document vector, and the dimensions and bits of its point on the curve.
BUCKETS = 1024
DIMENSIONS = 4
BITS = 12


def directions() -> np.ndarray:
    """The random projection from hashed vectors to points."""
    return np.random.default_rng(1).normal(size=(BUCKETS, DIMENSIONS))


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, doc_tokens, point``: each text's token ids and END_OF_TEXT, and its projected vector."""
    shared = Shared(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection, end = Encoder(shared.value), directions(), array("I", [END_OF_TEXT]).tobytes()
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = [own + end for own in encoder.encode([(t or "").encode() for t in part["text"].to_pylist()])]
                vectors = np.zeros((len(ids), BUCKETS))
                for vector, own in zip(vectors, ids):
                    bucket = np.frombuffer(own, np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(22)
                    vector[:] = np.log1p(np.bincount(bucket, minlength=BUCKETS))
                points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ projection
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(list(points), pa.list_(pa.float64()))],
                    ["doc_id", "ids", "doc_tokens", "point"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary, doc_tokens long, point array<double>")


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whole coordinates below ``2 ** bits``."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = x[i] >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(turned, low, swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ flip) >> bit & 1
    return key


def curve_order(points: DataFrame) -> DataFrame:
    """``_row, position``: where the tokens of each row of ``points`` start once all are put in order along the curve.

    ``points`` has ``_row, doc_tokens, point``.  Equal points, such as those of copies, are
    ordered by row, so they spread over as many partitions as they need.
    """
    spread = points.agg(*[f(F.col("point")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(DIMENSIONS)]).first()
    middle, width = (np.array([spread[f"{f}{i}"] or 0.0 for i in range(DIMENSIONS)]) for f in ("avg", "stddev_pop"))

    @F.pandas_udf("long")
    def key(point: pd.Series) -> pd.Series:
        scaled = (np.stack(point.to_numpy()) - middle) / np.maximum(width, 1e-12)
        return pd.Series(hilbert_keys(((1 << BITS) / (1 + np.exp(-1.7 * np.clip(scaled, -20, 20)))).astype(np.int64).clip(0, (1 << BITS) - 1)))

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            if len(batch):
                ends = before + np.cumsum(batch["doc_tokens"].to_numpy())
                starts, before = np.r_[before, ends[:-1]], int(ends[-1])
                yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(np.full(len(ends), part, np.int32)), pa.array(starts), pa.array(ends)], ["_row", "part", "start", "end"])

    keyed = saved(points.select("_row", "doc_tokens", key("point").alias("key")), "curve-keys")
    along = keyed.repartitionByRange("key", "_row").sortWithinPartitions("key", "_row")
    placed = saved(along.select("_row", "doc_tokens").mapInArrow(running, "_row long, part int, start long, end long"), "curve-order")
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("part").agg(F.max("end").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return placed.join(F.broadcast(bases), "part").select("_row", (F.col("base") + F.col("start")).alias("position"))


def last_sequences(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Starts of the sequences behind the last full one, whose lengths are falling powers of two and need no padding."""
    left = tokens % capacity
    return list(accumulate((1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1), initial=tokens - left))


def pack(tokenized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces in sequences of ``capacity`` tokens: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenized`` is a result of ``tokenize``.  Sequences lie along the curve and are full; what
    is left at its end fills sequences of a power of two.  ``ids`` are little-endian 32-bit
    numbers.  Repeated rows are packed each; no rows give no rows.
    """
    rows = saved(tokenized.withColumn("_row", F.monotonically_increasing_id()), "token-ids")
    total = rows.agg(F.sum("doc_tokens")).first()[0] or 0
    full, tail = total // capacity, last_sequences(total, capacity)
    order = saved(curve_order(rows.select("_row", "doc_tokens", "point")), "curve-positions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("row", "start", "length", "ids", "sequence_id", "offset")}
            for row, (position, ids) in enumerate(zip(batch["position"].to_pylist(), batch["ids"].to_pylist())):
                at, end = position, position + len(ids) // 4
                while at < end:
                    if at < full * capacity:
                        number = at // capacity
                        first, after = number * capacity, (number + 1) * capacity
                    else:
                        place = bisect_right(tail, at)
                        number, first, after = full + place - 1, tail[place - 1], tail[place]
                    stop = min(end, after)
                    own = (row, at - position, stop - at, ids[4 * (at - position) : 4 * (stop - position)], number, at - first)
                    for column, value in zip(out.values(), own):
                        column.append(value)
                    at = stop
            taken = batch.take(pa.array(out["row"], pa.int64()))
            columns = {"doc_id": taken["doc_id"], "start": pa.array(out["start"], pa.int64()), "length": pa.array(out["length"], pa.int64()), "ids": pa.array(out["ids"], pa.binary())}
            columns |= {"doc_tokens": taken["doc_tokens"], "sequence_id": pa.array(out["sequence_id"], pa.int64()), "offset": pa.array(out["offset"], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    id_type = tokenized.schema["doc_id"].dataType.simpleString()
    placed = rows.select("_row", "doc_id", "ids", "doc_tokens").join(order, "_row").select("doc_id", "ids", "doc_tokens", "position")
    return placed.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def curve_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in training sequences of 4096 tokens that hold similar documents, with a checksum of each piece."""
    pieces = pack(tokenize(documents(spark, tables_dir), read_vocabulary()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
