"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a cluster session: adaptive execution with skew-join splitting,
# UTC for every date and timestamp, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A union of hash-partitioned inputs may otherwise claim a partitioning that
    # adaptive coalescing breaks under a later sort-merge join.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reeltally", master: str | None = None, **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Capture dates are UTC dates; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for staging"
        )
    return root.rstrip("/")
