"""Connected components of a link table, by alternating large-star and small-star steps.

Both steps move links towards the smallest node of a neighbourhood (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  The neighbourhood minimum is an
ordinary aggregate that is combined before the shuffle, so a node with very many links
never has to be gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.tables import saved


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Every link ``u, v`` with ``low``, the smallest of ``u`` and its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the smallest node reachable.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  Nodes without a link to another node do not appear.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current = saved(pairs.distinct(), "links")
    before, state = None, _fingerprint(current)
    while state != before:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _toward_minimum(large.distinct()).select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("l")
        )
        current = saved(small.select("l.*").where("u != v").distinct(), "links")
        before, state = state, _fingerprint(current)
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
