"""Words in video titles."""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [normalize("NFC", word) for word in batch.column("written").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("written"), pa.array(words, pa.string())], ["written", "word"])


def title_words(latest: DataFrame) -> DataFrame:
    """Per word: videos and channels that use it in titles, and their views against the channel's mean.

    Words are in lower case and composed form.  Spark has no function for the
    latter, so it is applied outside it, to distinct words beyond Latin letters
    only.  Words are counted per channel first, so a common word costs no more
    than a rare one.
    """
    means = latest.groupBy("channel_id").agg(F.avg("view_count").alias("mean"))
    found = F.transform(F.regexp_extract_all("video_title", F.lit(WORD), F.lit(0)), F.lower)
    relative = F.when(F.col("mean") != 0, F.col("view_count") / F.col("mean"))
    used = latest.select("video_id", "channel_id", "view_count", F.array_distinct(found).alias("words")).join(means, "channel_id")
    used = used.select("video_id", "channel_id", relative.alias("relative"), F.explode("words").alias("written"))
    # No character below U+0300 changes in composition, and none combines with what stands before it.
    other = F.col("written").rlike(r"[^\x{0}-\x{2FF}]")
    composed = used.where(other).select("written").distinct().mapInArrow(_composed, "written string, word string")
    moved = used.where(other).join(composed, "written").dropDuplicates(["video_id", "word"])
    columns = ["channel_id", "relative", "word"]
    # A composed word can equal one that was written so in the same title.
    plain = used.where(~other).withColumn("word", F.col("written"))
    doubled = moved.where(~F.col("word").rlike(r"[^\x{0}-\x{2FF}]")).select("video_id", "word")
    plain = plain.join(doubled, ["video_id", "word"], "left_anti")
    per_channel = plain.select(columns).unionByName(moved.select(columns)).groupBy("word", "channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("relative").alias("sum"), F.count("relative").alias("known")
    )
    return per_channel.groupBy("word").agg(
        F.sum("n").alias("videos"), F.count(F.lit(1)).alias("channels"),
        F.try_divide(F.sum("sum"), F.sum("known")).alias("relative_views"),
    )
