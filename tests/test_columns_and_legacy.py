"""Column helpers and the legacy campaign's migration with patches and exclusions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadrat.functions.columns import ensure_columns, paste, strict_sum, strip_prefix
from quadrat.operators import habitat
from quadrat.plans import legacy
from quadrat.sources import exports
from tests.conftest import rows_of

# The legacy sheets, lengths and taxa below are made up for the tests.
C = "2014-12_Test_stereo-BRUVs"
LEGACY = ("campaignid string, sample string, latitude double, longitude double, date string, "
          "time string, depth string, observer string, location string, site string, status string, "
          "successful_count string, successful_length string")


def test_strip_prefix_removes_only_the_first_occurrence(spark):
    df = spark.createDataFrame([("broad.Macroalgae",), ("x.broad.y.broad.z",), ("none",), (None,),
                                ("a+b.c",)], "v string")
    got = [r[0] for r in df.select(strip_prefix("v", "broad.")).collect()]
    assert got == ["Macroalgae", "x.y.broad.z", "none", None, "a+b.c"]
    assert df.select(strip_prefix("v", "+b")).collect()[4][0] == "a.c"


def test_paste_prints_null_as_na_and_strict_sum_voids(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", "b", None), ("c", "d", 2.0), ("c", "d", 3.0)],
                               "x string, y string, n double")
    assert [r[0] for r in df.select(paste("x", "y")).collect()] == ["a NA", "a b", "c d", "c d"]
    sums = {r["x"]: r["s"] for r in df.groupBy("x").agg(strict_sum("n").alias("s")).collect()}
    assert sums == {"a": None, "c": 5.0}


def test_ensure_columns_adds_typed_nulls_only_where_absent(spark):
    df = spark.createDataFrame([("1", "kept")], "sample string, level_1 string")
    out = ensure_columns(df, {"level_1": "string", "level_2": "string", "count": "bigint"})
    assert out.columns == ["sample", "level_1", "level_2", "count"]
    assert out.collect()[0].asDict() == {"sample": "1", "level_1": "kept", "level_2": None, "count": None}
    assert dict(out.dtypes)["count"] == "bigint"


def test_legacy_sheet_migration_with_patches(spark):
    sheet = spark.createDataFrame([
        (C, "1", -33.1, 115.1, "2014-12-01", "09:30", "N/A", None, "L", "S", "Fished", "Yes", "Yes"),
        (C, "2", -33.2, 115.2, "2014-12-02", "10:15:30", "12.5", "Ann", "L", "S", "No-take", "No", "No"),
        (C, "3", -33.3, 115.3, None, None, "deep", None, "L", "S", "Fished", "No", "No")], LEGACY)
    patches = spark.createDataFrame(
        [(C, "2", "depth", "14"), (C, "3", "time", "07:00"), (C, "2", "observer", None), (C, "1", "latitude", "-30.5"), (C, "3", "latitude", "south"),
         (C, "1", "latitude", "-30.5"), (C, "1", "sample", "9"), (C, "1", "colour", "red"), (C, "8", "depth", "1"), ("other", "1", "depth", "1")],
        "campaignid string, sample string, field string, value string")
    out = {r["sample"]: (r["latitude_dd"], r["date_time"], r["depth_m"], r["observer_count"], r["observer_length"])
           for r in legacy.legacy_metadata_migration(sheet, patches=patches).collect()}
    assert out == {"1": (-30.5, "2014-12-01T09:30:00+08:00", 0.0, "Unknown", "Unknown"),
                   "2": (-33.2, "2014-12-02T10:15:30+08:00", 14.0, None, "Unknown"),
                   "3": (None, "NAT07:00:00+08:00", None, None, "Unknown")}
    none = spark.createDataFrame([], "campaignid string, sample string, family string, genus string, species string")
    idle = legacy.corrected_uploads(sheet, patches, none, none)["idle_patches"]
    assert rows_of(idle.select("sample", "field")) == [("1", "colour"), ("1", "depth"), ("1", "sample"), ("8", "depth")]


def test_legacy_lengths_with_exclusions(spark):
    lengths = spark.createDataFrame([
        (C, "1", None, "Labridae", "Coris", "a", 100.0, 900.0),
        (C, None, "2", "Labridae", "Coris", "b", 120.0, 950.0), (C, None, "2", "Labridae", "Coris", "a", 120.0, 950.0)],
        "campaignid string, opcode string, sample string, family string, genus string, species string, "
        "length_mm double, range_mm double")
    syn = spark.createDataFrame([("Labridae", "Coris", "b", None, None, "c")],
                                "family string, genus string, species string, family_correct string, "
                                "genus_correct string, species_correct string")
    traits = spark.createDataFrame([("Labridae", "Coris", "a", "1"), ("Labridae", "Coris", "a", "2")],
                                   "family string, genus string, species string, caab_code string")
    migrated = legacy.legacy_length_migration(lengths, syn, traits)
    assert rows_of(migrated.select("sample", "species", "caab_code", "precision_mm", "number", "stage")) == [
        ("1", "a", "1", 1.0, 1, "AD"), ("1", "a", "2", 1.0, 1, "AD"), ("2", "a", "1", 1.0, 1, "AD"), ("2", "a", "2", 1.0, 1, "AD"), ("2", "c", None, 1.0, 1, "AD")]
    excluded = spark.createDataFrame([(C, "2", "Labridae", "Coris", "c"), (C, "2", "Labridae", "Coris", "b"), ("other", "1", "Labridae", "Coris", "a")],
                                     "campaignid string, sample string, family string, genus string, species string")
    sheet = spark.createDataFrame([(C, s, *[None] * 11) for s in ("1", "2", "2", "3", None)], LEGACY)
    found = legacy.corrected_uploads(sheet, spark.createDataFrame([], "campaignid string, sample string, field string, value string"), excluded, migrated)
    assert rows_of(found["idle_exclusions"].select("campaignid", "species")) == [(C, "b"), ("other", "a")]
    summary = legacy.correction_summary(found["metadata"], found["length"], found["withdrawn"])
    assert rows_of(summary.select("sample", "lengths_kept", "lengths_withdrawn")) == [("1", 2, 0), ("2", 2, 1), ("2", 2, 1), ("3", 0, 0), (None, 0, 0)]


def test_depth_range_limits_the_histogram(spark):
    summary = spark.createDataFrame([("Macroalgae", 4, 12.0), ("Macroalgae", 2, 120.0), ("reef", 1, -3.0)],
                                    "habitat string, count long, depth_m double")
    assert rows_of(habitat.depth_by_habitat(summary, depth_range=(0.0, 100.0))) == [("Macroalgae", 10.0, 4)]
    assert len(habitat.depth_by_habitat(summary).collect()) == 3


def test_read_habitat_points_adds_missing_levels(spark, tmp_path):
    # Made-up habitat point table with an opcode column and only two levels.
    path = tmp_path / "points.csv"
    path.write_text("OpCode,Level_2,Level_3,Relief_Annotated\n7,Macroalgae,,no\n8,Substrate,Consolidated (hard),yes\n")
    df = exports.read_habitat_points(spark, str(path), campaignid=C)
    assert {"sample", "campaignid", "level_1", "level_8", "family", "relief_annotated"} <= set(df.columns)
    assert rows_of(df.select("sample", "level_2", "level_3", F.col("level_1").isNull())) == \
        [("7", "Macroalgae", None, True), ("8", "Substrate", "Consolidated (hard)", True)]
