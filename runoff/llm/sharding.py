"""Shards of bounded size by extendible hashing.

Every row has a 64-bit address.  A directory indexed by the leading bits names the bucket
of each address; only a bucket that exceeds the limit is split on further bits, until all
fit.  The first half of an address is a hash of the row's key, so rows of one key stay
together as long as they fit; the second half differs from row to row, so a key that is
larger than a shard is split like anything else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.llm.tables import documents, saved

SHARD_BYTES = 64 << 20
#: Bits that each further pass over the rows of oversized buckets looks ahead.
BITS = 8
ADDRESS_BITS = 64


def prefix(value: str, drop: int | Column) -> Column:
    """The column ``value`` without its last ``drop`` bits, 0 to 64."""
    drop = F.lit(drop) if isinstance(drop, int) else drop
    return F.when(drop < ADDRESS_BITS, F.call_function("shiftrightunsigned", F.col(value), drop.cast("int"))).otherwise(0).cast("long")


def split(rows: DataFrame, depth: int, deepest: int, limit: int) -> DataFrame:
    """The directory below buckets that are ``depth`` bits deep: ``_cell, _depth, _bytes`` for each used address prefix.

    A cell is a prefix of ``deepest`` bits.  Its ``_depth`` is that of the first bucket on the
    way down that fits, or NULL if the cell itself is still too large.
    """
    cells = rows.groupBy(prefix("_address", ADDRESS_BITS - deepest).alias("_cell")).agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"))
    ways = saved(cells, "cells").withColumn("_depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))).withColumn(
        "bucket", prefix("_cell", F.lit(deepest) - F.col("_depth"))
    )
    sizes = ways.groupBy("_depth", "bucket").agg(F.sum("bytes").alias("_bytes"), F.sum("rows").alias("rows"))
    fitting = sizes.where((F.col("_bytes") <= limit) | (F.col("rows") == 1) | (F.col("_depth") == ADDRESS_BITS)).drop("rows")
    found = ways.select("_cell", "_depth", "bucket").join(fitting, ["_depth", "bucket"], "left")
    first = F.min(F.when(F.col("_bytes").isNotNull(), F.struct("_depth", "_bytes"))).alias("first")
    return found.groupBy("_cell").agg(first).select("_cell", "first._depth", "first._bytes")


def assign(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (its address bits as text), ``depth`` and ``shard_bytes``.

    No shard exceeds ``limit`` by the column ``size``, unless it is a single row that does, and
    only buckets that exceed it are split.  NULL keys count as one key, NULL sizes as 0.  One
    shard that holds everything has the empty name.  Columns of these names in ``rows`` are
    replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "depth", "shard_bytes")]
    spread = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0xFFFFFFFF))
    address = F.shiftleft(F.xxhash64(key), 32).bitwiseOR(spread)
    left = saved(rows.select(*own, address.alias("_address"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_bytes")), "addresses")
    total = left.agg(F.sum("_bytes")).first()[0] or 0
    # The first pass looks a little deeper than shards of even size would lie.
    depth, deepest, done = 0, min(ADDRESS_BITS, math.ceil(math.log2(max(1, total / limit))) + 2), []
    while True:
        directory = saved(split(left, depth, deepest, limit), "directory")
        placed = left.withColumn("_cell", prefix("_address", ADDRESS_BITS - deepest)).join(directory.withColumnRenamed("_bytes", "_shard_bytes"), "_cell")
        bits = F.lpad(F.bin(prefix("_cell", F.lit(deepest) - F.col("_depth"))), F.col("_depth"), F.lit("0"))
        done.append(placed.where("_depth is not null").select(*own, bits.alias("shard"), F.col("_depth").alias("depth"), F.col("_shard_bytes").alias("shard_bytes")))
        if directory.where("_depth is null").isEmpty():
            break
        left, depth, deepest = placed.where("_depth is null").select(left.columns), deepest, min(deepest + BITS, ADDRESS_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every row of ``documents``, by the bytes of its text: ``doc_id, n_bytes, shard, depth, shard_bytes``."""
    sizes = documents(spark, tables_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign(sizes, "doc_id", "n_bytes")
