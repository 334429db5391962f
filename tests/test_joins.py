"""The size-checked broadcast falls back to a shuffle join with the same result."""

from __future__ import annotations

import os

from saleslake import config
from saleslake.operators import quality
from saleslake.operators.joins import sized_small_side
from saleslake.sources import feed

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def test_current_rows_without_broadcast_are_the_same(spark):
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "order_rows.parquet"))
    broadcast = feed.current_rows(rows)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(config.BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = feed.current_rows(rows)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert_same_rows(spark_rows(shuffled), spark_rows(broadcast))
        scored = quality.quality_score(feed.with_typed_cells(shuffled)).collect()
        assert scored == quality.quality_score(feed.with_typed_cells(broadcast)).collect()
    finally:
        spark.conf.unset(config.BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_few_but_long_rows_are_not_broadcast(spark):
    small = spark.createDataFrame([(1, "x" * 600), (2, "y" * 600)], "id int, path string")
    hinted = lambda: "ResolvedHint" in sized_small_side(small)._jdf.queryExecution().analyzed().toString()
    assert hinted()
    spark.conf.set(config.BROADCAST_BYTES_CONF, "1000")
    try:
        assert not hinted()
    finally:
        spark.conf.unset(config.BROADCAST_BYTES_CONF)
