"""Page parsing and quarantine on small made-up page bodies.

All bodies below are invented for the tests; they only mimic the shape of API
replies.
"""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from reeltally import schemas
from reeltally.operators import catalog
from reeltally.sources import pages

CAPTURED = dt.datetime(2024, 7, 1, 1, 0, 0)


def video_item(vid, stats=True, details=True, duration="PT1M"):
    item = {"id": vid, "snippet": {"publishedAt": "2024-06-30T10:00:00Z", "channelId": "UCx",
                                   "title": f"title {vid}", "channelTitle": "Chan"}}
    if details:
        item["contentDetails"] = {"duration": duration} if duration else {}
    if stats:
        item["statistics"] = {"viewCount": "12", "likeCount": "3"}
    return item


def video_pages(spark, bodies):
    rows = [(i, 7, CAPTURED, CAPTURED, ["a", "b"], b) for i, b in bodies]
    return spark.createDataFrame(rows, schemas.VIDEO_PAGES)


def test_quarantine_reasons(spark):
    df = video_pages(spark, [
        (1, json.dumps({"items": [video_item("a")]})),
        (2, '{"items": [{"id": "a"}'),
        (3, json.dumps({"error": {"code": 403}})),
        (4, json.dumps({"kind": "x", "pageInfo": {"totalResults": 0}})),
        (5, "not json at all"),
        (5, "not json at all"),
    ])
    bad = {(r["page_id"], r["reason"]) for r in pages.quarantined_pages(df, "video_pages").collect()}
    assert bad == {(2, "malformed"), (3, "error"), (4, "no_items"), (5, "malformed")}


@pytest.mark.parametrize("tail", [" junk", "{}", ",{}", "] x", "}", "]}", ',"b":2', "]", "}]"])
def test_text_after_the_reply_makes_a_page_unusable(spark, tail):
    df = video_pages(spark, [(1, json.dumps({"items": [video_item("a")]}) + tail)])
    assert [r["reason"] for r in pages.quarantined_pages(df, "video_pages").collect()] == ["malformed"]
    assert pages.parse_video_pages(df).count() == 0


def test_a_page_with_an_error_member_gives_no_rows_whatever_its_value(spark):
    items = json.dumps([video_item("a")])
    bodies = ['{"error": null, "items": %s}' % items, '{"\\u0065rror": 0, "items": %s}' % items]
    df = video_pages(spark, list(enumerate(bodies)))
    assert [r["reason"] for r in pages.quarantined_pages(df, "video_pages").collect()] == ["error", "error"]
    assert pages.parse_video_pages(df).count() == pages.asked_and_returned(df).count() == 0
    titled = {**video_item("a"), "note": {"error": 1}}
    inner = video_pages(spark, [(1, json.dumps({"items": [titled]}))])
    assert pages.parse_video_pages(inner).count() == 1


def test_an_ill_typed_block_reads_as_absent(spark):
    odd = {**video_item("a"), "statistics": []}
    df = video_pages(spark, [(1, json.dumps({"items": [odd, video_item("b")]}) + "\n")])
    rows = {r["video_id"]: r["view_count"] for r in pages.parse_video_pages(df).collect()}
    assert rows == {"a": 0, "b": 12}
    assert pages.quarantined_pages(df, "video_pages").count() == 0


def test_bodies_are_parsed_once(spark):
    df = pages.parse_video_pages(video_pages(spark, [(1, "{}")]))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_parse_video_pages_defaults_and_redelivery(spark):
    body = json.dumps({"items": [video_item("a"), video_item("b", stats=False, details=False)]})
    df = video_pages(spark, [(1, body), (1, body)])
    rows = {r["video_id"]: r for r in pages.parse_video_pages(df).collect()}
    assert len(rows) == 2
    assert rows["a"]["view_count"] == 12 and rows["a"]["comment_count"] == 0
    assert rows["a"]["video_duration_seconds"] == 60
    assert rows["b"]["like_count"] == 0 and rows["b"]["video_duration_seconds"] == 0


def test_missing_required_field_fails(spark):
    item = video_item("a")
    del item["snippet"]["title"]
    df = video_pages(spark, [(1, json.dumps({"items": [item]}))])
    with pytest.raises(PySparkException):
        pages.parse_video_pages(df).collect()


def test_playlist_positions_count_occurrences(spark):
    def body(vids):
        return json.dumps({"items": [{"contentDetails": {"videoId": v, "videoPublishedAt": "2024-01-01T00:00:00Z"}}
                                     for v in vids]})
    rows = [
        (1, 9, CAPTURED, "PLa", 1, body(["x", "y", "x"])),
        (2, 9, CAPTURED, "PLa", 1, body(["x", "y", "x"])),
        (3, 9, CAPTURED, "PLa", 4, body(["z"])),
    ]
    df = spark.createDataFrame(rows, schemas.PLAYLIST_ITEM_PAGES)
    items = catalog.parse_playlist_items(pages.parse_playlist_item_listing(df))
    got = {r["video_id"]: r["item_pos"] for r in items.collect()}
    assert got == {"x": 1, "y": 2, "z": 4}


def test_channel_pages_without_items(spark):
    rows = [
        (1, 9, CAPTURED, "UCa", None, json.dumps({"items": [{"id": "UCa", "snippet": {"title": "A", "customUrl": "@a"},
                                                          "contentDetails": {"relatedPlaylists": {"uploads": "UUa"}}}]})),
        (2, 9, CAPTURED, "UCb", None, json.dumps({"kind": "x"})),
        (3, 9, CAPTURED, None, "@A", "{broken"),
    ]
    df = spark.createDataFrame(rows, schemas.CHANNEL_PAGES)
    got = {r["page_id"]: r["uploads_playlist_id"] for r in pages.parse_channel_pages(df).collect()}
    assert got == {1: "UUa", 2: None, 3: None}
    reasons = {r["page_id"]: r["reason"] for r in pages.quarantined_pages(df, "channel_pages").collect()}
    assert reasons == {3: "malformed"}
