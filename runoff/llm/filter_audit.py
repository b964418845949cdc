"""How quality filters interact: what each removes under every order of application.

A document is reduced to the set of filters that it fails, so a part of the corpus is at
most ``2 ** filters`` counted sets, however many documents it has.  In the min-plus algebra
the product of the sets (0 where a filter fails, infinite where it passes) with the place of
each filter in each order is the step at which an order removes a set.  All figures are sums
of counts scattered to those steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import LABELS, documents, saved
from runoff.sources.tables import read_table

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKS = r"[#$%&*|]"
#: Too few words, too few distinct words, too many capitals, marks of markup or code, and a
#: text that an earlier document has.
FILTERS = "ABCDE"


def failed_on_text(text: Column) -> Column:
    """The filters A to D that ``text`` fails, as bits from the lowest."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(MARKS),
    ]
    return sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(fails)), F.lit(0))


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents of each language that fail exactly a set of filters.

    ``docs`` needs ``doc_id, text, lang``; other columns are ignored.  A NULL text or language
    is empty.  Of the documents with one text only that of the smallest ``doc_id`` passes the
    last filter; a NULL ``doc_id`` counts as the largest, and of repeated rows one passes.
    Documents without a label are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_on_text(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("text_key"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = saved(narrow.join(marks, "doc_id", "left").select("doc_id", "part", "failed", "text_key", *flags), "failed-filters")
    kind, repeated = ["part", "failed", "good", "toxic"], F.lit(1 << FILTERS.index("E"))
    # Counting the first document of each text tells the repeated ones apart without a join.
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *kind)).alias("x")).groupBy(*[f"x.{c}" for c in kind]).count()
    all_rows = rows.groupBy(*kind).count()
    moved = first.select(*kind, F.explode(F.array(F.struct(F.col("failed").alias("to"), F.col("count").alias("n")), F.struct((F.col("failed") + repeated).alias("to"), (-F.col("count")).alias("n")))).alias("x"))
    counts = all_rows.select("part", (F.col("failed") + repeated).alias("failed"), "good", "toxic", F.col("count").alias("n")).unionByName(
        moved.select("part", F.col("x.to").alias("failed"), "good", "toxic", "x.n")
    )
    amounts = {"documents": F.col("n"), "good": F.when(F.col("good"), F.col("n")).otherwise(0), "toxic": F.when(F.col("toxic"), F.col("n")).otherwise(0)}
    return counts.groupBy("part", "failed").agg(*[F.sum(x).alias(name) for name, x in amounts.items()])


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each set; the number of filters if it never does.

    ``failed`` holds a row of flags per set, ``places`` each filter's place in each order.
    """
    count = places.shape[1]
    costs = np.where(failed, 0, count)
    return np.minimum((costs[:, None, :] + places[None, :, :]).min(axis=2), count)


def interactions(sets: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """The effect of every step of every order of ``filters`` on each ``part`` of ``sets``.

    ``sets`` is a result of ``failed_sets``.  Returns ``part, filter_order, step, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley``, zeros included;
    ``redundant`` counts documents that the step's filter would have removed had an earlier
    one not done so, and ``shapley`` what the filter removes, summed over all orders.
    """
    count, names = len(filters), list(filters)

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        orders = np.array(list(permutations(range(count))))
        failed = part["failed"].to_numpy()[:, None] >> np.arange(count) & 1 == 1
        steps = removal_steps(failed, np.argsort(orders, axis=1))
        slot = steps + np.arange(len(orders)) * (count + 1)

        def scattered(weights: np.ndarray) -> np.ndarray:
            out = np.zeros(len(orders) * (count + 1), np.int64)
            np.add.at(out, slot.ravel(), np.repeat(weights, len(orders)))
            return out.reshape(len(orders), count + 1)[:, :count]

        documents = part["documents"].to_numpy()
        removed = scattered(documents)
        shapley = np.zeros(count, np.int64)
        np.add.at(shapley, orders.ravel(), removed.ravel())
        alone = failed & (failed.sum(axis=1) == 1)[:, None]
        columns = {
            "kept": documents.sum() - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": (documents @ failed)[orders] - removed,
            "unique_fails": (documents @ alone)[orders],
            "good_lost": scattered(part["good"].to_numpy()),
            "toxic_lost": scattered(part["toxic"].to_numpy()),
            "shapley": shapley[orders],
        }
        out = pd.DataFrame({name: values.ravel() for name, values in columns.items()})
        out.insert(0, "part", part["part"].iloc[0])
        out.insert(1, "filter_order", np.repeat(["".join(names[i] for i in order) for order in orders], count))
        out.insert(2, "step", np.tile(np.arange(1, count + 1), len(orders)))
        return out

    figures = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return sets.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {figures}")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language of ``documents`` under all 120 orders."""
    return interactions(failed_sets(documents(spark, tables_dir), read_table(spark, tables_dir, LABELS)))
