"""Joins of wide rows with tables of a checked size."""

import pytest
from pyspark.sql import functions as F

from tankbooks.llm.storage import join_named


@pytest.mark.parametrize("most_rows, most_keys", [(100, 100), (1, 100), (1, 1)])
def test_named_rows_are_found_at_any_size(spark, most_rows, most_keys):
    rows = spark.range(1000).select(F.struct("id", (F.col("id") % 7).alias("rest")).alias("key"), F.lit("long text").alias("text"))
    named = rows.where("key.id % 100 = 5").select("key", F.col("key.id").alias("name"))
    found = join_named(rows, named, "key", most_rows, most_keys)
    assert sorted(row["name"] for row in found.collect()) == list(range(5, 1000, 100))
    assert found.columns == ["key", "text", "name"]


def test_rows_without_a_partner_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.col("id").alias("key"), F.lit("long text").alias("text"))
    named = rows.where("key % 100 = 5").select("key")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as for tables above it
    try:
        plan = join_named(rows, named, "key", most_rows=1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    below = plan.partition("Exchange hashpartitioning(key#")[2]
    assert "LeftSemi" in below.partition("Exchange hashpartitioning(key#")[0]
