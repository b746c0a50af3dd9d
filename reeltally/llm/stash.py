"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a fresh folder; on a cluster
    a missing setting is an error, because executors share no local disk.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return checkpoint_root(spark)


def stash(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder, with these options of the Parquet writer, and read it back.

    The copy survives lost executors, cuts the lineage, and gives the planner
    the table's real size, so small tables are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python tasks this many rows at a time, for rows so large that the usual number fills a task's memory.

    It holds for what runs inside the ``with`` block, such as ``stash``.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
