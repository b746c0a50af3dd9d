"""reeltally: daily engagement snapshots of video catalogues, kept with Spark.

The package turns landed API response pages (video details, playlists, playlist
items, searches and channel lookups) into typed DataFrames, attributes videos to
playlists, and maintains a periodic snapshot table with one row per video per
capture day.  Three jobs write that table: ingest (new videos since each
channel's high-water mark), refresh (recent videos' counters) and backfill
(every upload that has no row yet).  Everything is expressed with the DataFrame
API so that Catalyst plans it and the work spreads across a cluster.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
