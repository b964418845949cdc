"""Each stage of the corpus pipeline on clashing columns, repeated rows and an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with made-up labels and benchmark items."""
    spark.createDataFrame([(3, 1, 0), (6, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "Which river is the longest of all? It is the river Nile.")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, docs, tables, stage):
    clashing = docs.withColumns({"score": F.lit(7.0), "predicted": F.lit(1), "features": F.lit("own"), "document": F.lit("own"), "kept": F.lit(0)})
    found = stage(spark, clashing, tables)
    rows = found.collect()
    assert found.columns == clashing.columns and rows
    assert {(r.score, r.predicted, r.features, r.document) for r in rows} == {(7.0, 1, "own", "own")}
    assert stage(spark, clashing.limit(0), tables).count() == 0


def test_packing_takes_what_the_stages_leave(spark, docs, tables):
    assert corpus_pipeline.pack_sequences(spark, docs, tables).where("piece = 0").count() == docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), tables).count() == 0
