"""Tests that salted joins distribute hot keys and that id filters stay exact regardless of bitmap saturation."""

import pytest
from pyspark.sql import functions as F

from polewright.llm import selection
from polewright.llm.skew import with_group_summary, with_rare_group_summary
from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import assert_rows_equal, session_conf


@pytest.mark.parametrize("summarise", [with_group_summary, with_rare_group_summary])
def test_hot_key_is_distributed_across_partitions(spark, summarise):
    df = spark.range(6_002).selectExpr(
        "if(id >= 6000, -2, if(id % 3 = 0, -1, id)) AS key", "id"
    )
    with session_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = summarise(
            df, "key", {"size": F.count("*")}, salt_by="id", keep=F.col("size") != 2
        )
        assert_rows_equal(joined.groupBy("size").count(), [(1, 4_000), (2_000, 2_000)])
        assert (
            max(
                row["count"]
                for row in joined.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1_200
        )


@pytest.mark.parametrize("words", [1, 4, selection.BITMAP_WORDS])
def test_id_filters_are_exact_for_any_bitmap_size(spark, monkeypatch, words):
    monkeypatch.setattr(selection, "BITMAP_WORDS", words)
    documents = spark.range(-500, 500).selectExpr(
        "int(nullif(id, 1)) AS doc_id", "'a' AS word", "id AS bits"
    )
    ids = spark.range(-600, 600, 3).toDF("doc_id")
    assert_rows_equal(
        selection.filter_by_ids(documents, ids), documents.where("bits % 3 = 0")
    )
    assert_rows_equal(
        selection.exclude_by_ids(documents, ids), documents.where("bits % 3 != 0")
    )
