"""The whole pipeline on small tables, and its stages on tables with columns of clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidings.llm import near_copies


def test_stages_keep_whole_documents_in_order(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns, name
        kept = after.collect()
        assert 0 < len(kept) <= docs.count() and set(kept) <= set(docs.collect()), name
    order = corpus_pipeline.run(spark, base).collect()
    assert order and {row.doc_id for row in order} <= {row.doc_id for row in docs.collect()}


@pytest.mark.parametrize("column", ["copy", "component_id", "kept", "node"])
def test_near_copies_beside_a_column_of_a_clashing_name(spark, prose, column):
    text = prose(1, 80)
    docs = spark.createDataFrame([(1, text), (2, text), (3, prose(2, 80))], "doc_id long, text string").withColumn(column, F.lit(7))
    found = near_copies.without_near_copies(docs)
    assert found.columns == docs.columns and sorted(row.doc_id for row in found.collect()) == [1, 3]
