"""Stored tables whose rows are replaced by key, one whole version after the other.

A store is a folder with a dataset for each version and a log, ``versions``, that names
the finished ones.  A version counts from the moment its log entry, a single small
file, is there.  So readers always find a whole version, and after a failed run the one
before it.  Earlier versions stay until whoever owns the folder removes them.

Refresh a store from one job at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import sized_broadcast


def _log(spark: SparkSession, path: str, number: int, rows: str) -> None:
    spark.createDataFrame([(number, rows)], "number long, rows string").coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _newest(spark: SparkSession, path: str) -> tuple[int, str]:
    last = spark.read.schema("number long, rows string").parquet(f"{path}/versions").orderBy(F.desc("number"), "rows").first()
    return last["number"], last["rows"]


def create_store(rows: DataFrame, path: str) -> None:
    """Begin a store at ``path``, which must not exist, with ``rows``; equal rows are stored once."""
    name = f"rows-{uuid.uuid4().hex}"
    rows.distinct().write.parquet(f"{path}/{name}")
    _log(rows.sparkSession, path, 1, name)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest finished version."""
    return spark.read.parquet(f"{path}/{_newest(spark, path)[1]}")


def refresh_store(spark: SparkSession, path: str, delivery: DataFrame, key: str) -> DataFrame:
    """Replace all stored rows of each delivered ``key`` by its delivered rows, and tell what that did.

    Returns one row per key in the refreshed store: (key, row_count, change), where
    change is ``kept`` for keys that weren't delivered, ``added`` for new ones,
    ``unchanged`` if the same rows were stored already and ``changed`` otherwise.  Rows
    are the same if all their columns are equal, NULLs included; equal delivered rows
    count once, and a NULL key is a key like any other.  The delivery needs all
    stored columns, in any order; others are left out.

    If nothing was added or changed, no version is written, so a repeated delivery
    leaves the store as it is.  Stored rows are shuffled only if the delivery has too
    many keys to be copied to every task.
    """
    number, name = _newest(spark, path)
    stored = spark.read.parquet(f"{path}/{name}")
    run = uuid.uuid4().hex
    delivery.select(*stored.columns).distinct().write.parquet(f"{path}/delivery-{run}")
    delivered = spark.read.schema(stored.schema).parquet(f"{path}/delivery-{run}")
    keys = sized_broadcast(delivered.select(F.col(key).alias("_key")).distinct())
    known = stored[key].eqNullSafe(keys["_key"])
    kept = stored.join(keys, known, "left_anti")

    both = stored.join(keys, known, "left_semi").withColumn("_new", F.lit(0)).union(delivered.withColumn("_new", F.lit(1)))
    rows = both.groupBy(*stored.columns).agg(F.min("_new").alias("_least"), F.max("_new").alias("_most"))
    one_sided = F.count(F.when(F.col("_least") == F.col("_most"), 1))
    change = F.when(F.min("_least") == 1, "added").when(one_sided == 0, "unchanged").otherwise("changed")
    replaced = rows.groupBy(key).agg(F.sum("_most").alias("row_count"), change.alias("change"))
    untouched = kept.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), F.lit("kept").alias("change"))
    untouched.union(replaced).write.parquet(f"{path}/changes-{run}")

    changes = spark.read.parquet(f"{path}/changes-{run}")
    if not changes.where(F.col("change").isin("added", "changed")).isEmpty():
        kept.union(delivered).write.parquet(f"{path}/rows-{run}")
        _log(spark, path, number + 1, f"rows-{run}")
    return changes
