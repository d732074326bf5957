"""Replacing whole campaigns: all at once, emptied ones included, and repeatable."""

from __future__ import annotations

from quadrat.sources import campaign_store as store
from tests.conftest import bag, rows_of

# All rows in these tests are made up for the tests.
SCHEMA = "campaignid string, sample string, count double"


def test_campaigns_are_replaced_whole_and_only_once_published(spark, tmp_path):
    path = str(tmp_path / "store")
    first = [("a", "1", 1.0), ("a", "2", 2.0), ("b", "1", 3.0), (None, "1", 4.0), ("", "1", 5.0), ("none", "1", 6.0)]
    store.replace_campaigns(spark.createDataFrame(first, SCHEMA), path)
    assert rows_of(store.read_store(spark, path, SCHEMA)) == bag(first)

    # A batch that was written but not published changes nothing.
    again = spark.createDataFrame([("a", "3", 9.0)], SCHEMA)
    batch = store.write_batch(again, path)
    assert rows_of(store.read_store(spark, path, SCHEMA)) == bag(first)

    # Campaign b was processed again and has no rows any more.
    processed = spark.createDataFrame([("a",), ("b",)], "campaignid string")
    store.publish_batch(processed, path, batch)
    want = bag([("a", "3", 9.0), *first[3:]])
    assert rows_of(store.read_store(spark, path, SCHEMA)) == want
    store.replace_campaigns(again, path, processed)
    assert rows_of(store.read_store(spark, path, SCHEMA)) == want


def test_store_without_rows_reads_as_empty(spark, tmp_path):
    path = str(tmp_path / "store")
    store.replace_campaigns(spark.createDataFrame([], SCHEMA), path)
    assert store.read_store(spark, path, SCHEMA).columns == ["campaignid", "sample", "count"]
    assert rows_of(store.read_store(spark, path, SCHEMA)) == []
