"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor left and the folder of the
tables, and returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm import decontamination, lines, packing, simhash, toxicity
from runoff.llm.tables import BENCHMARK, LABELS, documents, saved
from runoff.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labelled ones, does not reject."""
    model = toxicity.train(docs, read_table(spark, tables_dir, LABELS))
    # The document travels as one column, so none of its own is taken for the model's.
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return toxicity.score(whole, model).where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus."""
    return lines.deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.uncontaminated(docs, read_table(spark, tables_dir, BENCHMARK))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokenized documents' places in training sequences."""
    return packing.pack(packing.tokenize(docs, packing.read_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
