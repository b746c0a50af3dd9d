"""Readers for the landed tables and the snapshot table, always with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions import parse_instant
from reeltally.session import use_utc
from reeltally.sources.pointer import current_parts


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", lambda: None)() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty_snapshots(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.SNAPSHOT)


class Landing:
    """The landing area: one Parquet table per landed source under ``data_dir``.

    Each property is a lazy scan with the table's fixed schema, so Catalyst can
    prune columns and push filters (for example on ``run_id``) into the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED[name]).parquet(self.path(name))

    @property
    def video_pages(self) -> DataFrame:
        return self.table("video_pages")

    @property
    def playlist_item_pages(self) -> DataFrame:
        return self.table("playlist_item_pages")

    @property
    def playlist_pages(self) -> DataFrame:
        return self.table("playlist_pages")

    @property
    def search_pages(self) -> DataFrame:
        return self.table("search_pages")

    @property
    def channel_pages(self) -> DataFrame:
        return self.table("channel_pages")

    @property
    def tracked_channels(self) -> DataFrame:
        return self.table("tracked_channels")

    @property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @property
    def snapshot_export_path(self) -> str:
        return self.path("daily_metrics")

    def snapshots(self) -> DataFrame:
        """The exported snapshot table, typed (see ``typed_snapshots``)."""
        return typed_snapshots(self.spark, self.snapshot_export_path)


def stored_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Scan of a snapshot export exactly as stored, publish times as text."""
    return spark.read.schema(schemas.SNAPSHOT_EXPORT).parquet(path)


def typed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Scan of a snapshot export with ``published_at`` parsed to an instant.

    Every row is kept, duplicates included.  Text that does not parse fails the
    job.  A table that does not exist reads as empty; other errors propagate.
    """
    use_utc(spark)
    try:
        raw = spark.read.schema(schemas.SNAPSHOT_EXPORT).parquet(path)
        raw.schema  # resolve now so a missing path is detected here
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_snapshots(spark)
        raise
    return raw.withColumn("published_at", parse_instant("published_at", "published_at"))


def read_snapshot_table(spark: SparkSession, table_path: str, marked: bool = False) -> DataFrame:
    """Scan of the snapshot table as the jobs last left it (typed, partitioned by date).

    A missing table reads as empty, which lets the first write create it.  With
    ``marked``, the rows carry FROM_PAGE: whether a fold of landed pages wrote them.
    """
    use_utc(spark)
    schema = schemas.MARKED_SNAPSHOT if marked else schemas.SNAPSHOT
    parts = current_parts(spark, table_path)
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [
        f"{table_path}/{write}/data_capture_date={date}" for date, writes in parts.items() for write in writes
    ]
    df = spark.read.schema(schema).option("basePath", table_path).parquet(*folders)
    return df.select(*schema.names)


def snapshot_columns(df: DataFrame, marked: bool = False) -> DataFrame:
    """Project to the snapshot row in its column order and types."""
    schema = schemas.MARKED_SNAPSHOT if marked else schemas.SNAPSHOT
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
