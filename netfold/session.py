"""The shared work folder and tables kept in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    It must be on storage every executor can reach; jobs never fall back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the work folder as Parquet and read it back.

    Later stages read the table instead of computing it again, and Spark chooses
    how to join it by its true size.
    """
    path = f"{work_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
