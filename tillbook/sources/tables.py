"""Stored warehouse tables: one Parquet table per name under a root folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table by name."""
    return spark.read.parquet(table_path(root, name))


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Stream checkpoints and intermediate tables must live on storage every
    executor sees, which is what ``spark.checkpoint.dir`` names. Without that
    setting a cluster job fails; a session on one machine gets a folder under
    the system's temporary one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillbook-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation. A join with the reread table also shuffles both sides
    plainly, which lets adaptive execution split a hot key.
    """
    path = shared_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_table(spark: SparkSession, root: str, name: str, schema: str, replace: bool = False) -> str:
    """Create an empty typed table unless it exists (or replace it when asked).

    An entitlement table created this way denies everything until rows are
    appended to it.
    """
    path = table_path(root, name)
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite" if replace else "ignore").parquet(path)
    return path


def append_rows(df: DataFrame, root: str, name: str, columns: list[str]) -> str:
    """Append the rows of ``df`` to a stored table, matching columns by name."""
    path = table_path(root, name)
    df.select(*columns).write.mode("append").parquet(path)
    return path
