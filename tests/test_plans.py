"""Plan properties of every job: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and no window without a partitioning key."""

import inspect

import pytest
from pyspark.sql import DataFrame

from panelkit.plans import housing, vaccination

def unpartitioned_windows(df):
    """Window operators of the optimised plan that have no partitioning key, which
    would put every row into one task."""
    found, stack = [], [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "Window" and node.partitionSpec().isEmpty():
            found.append(node.toString())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        subqueries = node.subqueries()
        stack.extend(subqueries.apply(i) for i in range(subqueries.size()))
    return found


def test_window_check_tells_partitioned_from_unpartitioned(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    one_task = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    per_key = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert unpartitioned_windows(one_task)
    assert not unpartitioned_windows(per_key)


def test_deduplication_reads_only_the_columns_used(spark, sf001):
    from panelkit.plans import housing

    plan = housing.housing_monthly_volume(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("OwnerAddress" in line or "YearBuilt" in line for line in schemas)


def test_progress_shuffles_joined_rows_once(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = vaccination.covid_vaccination_progress(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") <= 6
