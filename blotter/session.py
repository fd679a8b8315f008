"""Where jobs keep the intermediate tables they write.

Jobs that materialise a table (a de-duplicated copy, a quarantine table, a
streaming sink) need a folder that every executor can reach.  The cluster
names it in ``spark.checkpoint.dir``; we read it from the session.  Only a
session running on a ``local`` master without that setting gets a fresh
folder of its own, so a cluster job never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the SparkContext).  When neither is set and the master is local, a fresh
    temporary folder is created and registered as the checkpoint folder;
    on any other master a missing setting is an error.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; jobs that write intermediate tables "
            "need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/blotter/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that later steps start from files.

    ``options`` go to the Parquet writer; names with dots are passed as ``**{"parquet.block.size": n}``.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
