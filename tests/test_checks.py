"""Quality checks find planted faults and pass clean rows (worked examples)."""

from __future__ import annotations

from quadrat.operators import checks, habitat
from quadrat.session import checkpoint_dealt
from tests.conftest import bag, rows_of

PERIODS = ("campaignid string, sample string, period string, time_start double, time_end double, "
           "has_end int")
FISH = ("campaignid string, sample string, family string, genus string, species string, "
        "number long, length_mm double, range_mm double, rms_mm double, precision_mm double")
TRAITS = ("family string, genus string, species string, caab_code string, length_max_mm double, "
          "marine_region array<string>")
SYN = ("family string, genus string, species string, family_correct string, genus_correct string, "
       "species_correct string")
B = "2024-04_Test_stereo-BRUVs"

# All periods, measurements and taxa in these tests are made up for the tests.


def test_wrong_period_length_rounds_half_to_even(spark):
    periods = spark.createDataFrame([
        (B, "1", "P1", 0.0, 59.5, 1), (B, "2", "P1", 0.0, 60.5, 1), (B, "3", "P1", 0.0, 60.6, 1),
        (B, "4", "P1", 0.0, None, 0), ("2024-04_Test_BOSS", "5", "5", 0.0, 3.4, 1),
        ("2024-04_Test_BOSS", "6", "6", 0.0, 3.6, 1)], PERIODS)
    got = rows_of(checks.wrong_period_length(periods).select("sample", "period_minutes"))
    assert got == [("3", 61.0), ("4", None), ("6", 4.0)]


def fish(spark, rows):
    return spark.createDataFrame(
        [(B, "1", "Labridae", "Coris", "a", 1, *r) for r in rows], FISH)


def test_length_outliers_example(spark):
    traits = spark.createDataFrame([("Labridae", "Coris", "a", "1", 1000.0, None)], TRAITS)
    syn = spark.createDataFrame([], SYN)
    got = rows_of(checks.length_outliers(
        fish(spark, [(100.0, 1.0, 1.0, 1.0), (900.0, 1.0, 1.0, 1.0), (150.0, 1.0, 1.0, 1.0),
                     (850.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]), syn, traits)
        .select("length_mm", "reason", "difference", "percent_of_fb_max"))
    assert got == [(100.0, "too small", 50.0, 10.0), (900.0, "too big", 50.0, 90.0)]


def test_measurement_limits_are_strict_and_skip_nan(spark):
    nan = float("nan")
    rows = [(100.0, 8000.0, 20.0, 10.0), (100.0, 8000.1, 20.1, 10.1), (0.0, 1.0, nan, 0.5),
            (0.0, None, None, 0.0), (None, None, None, 5.0)]
    f = fish(spark, rows)
    assert [r["rms_mm"] for r in checks.over_rms(f).collect()] == [20.1]
    assert [r["range_mm"] for r in checks.over_range(f).collect()] == [8000.1]
    prec = rows_of(checks.over_precision(f).select("length_mm", "precision_mm", "precision_percent"))
    assert prec[0][:2] == (0.0, 0.5) and prec[0][2] is None
    assert prec[1][:2] == (100.0, 10.1) and abs(prec[1][2] - 10.1) < 1e-9
    assert len(prec) == 2


def test_malformed_ids_and_duplicates(spark):
    # Made-up deployment ids for the test, including the odd spellings a sheet can hold.
    sheet = spark.createDataFrame(
        [(B, None, 1.0, 2.0), (B, "", 1.0, 2.0), (B, " 7", 3.0, 4.0), (B, "7\t", 5.0, 6.0),
         (B, "1204RC3", 7.0, 8.0), (B, "1204RC3", 7.0, 8.0), (B, "9", None, None),
         (B, "10", None, None)],
        "campaignid string, sample string, latitude_dd double, longitude_dd double")
    assert rows_of(checks.malformed_sample_ids(sheet).select("sample", "reason")) == \
        bag([(" 7", "padded"), ("", "empty"), ("7\t", "padded"), (None, "null")])
    assert rows_of(checks.duplicate_samples(sheet).select("sample", "n")) == [("1204RC3", 2)]
    dup = rows_of(checks.duplicate_coordinates(sheet).select("sample", "n_at_position"))
    assert dup == bag([("", 2), ("1204RC3", 2), ("1204RC3", 2), (None, 2)])


def test_wrong_point_count_example(spark):
    pts = spark.createDataFrame(
        [(i, B, s, "forward", None, None, "no") for s, n in (("1", 40), ("2", 40), ("3", 7))
         for i in range(n)],
        "point_id long, campaignid string, sample string, view string, label_uuid string, "
        "label_lineage_names string, relief_annotated string")
    sheet = spark.createDataFrame(
        [(B, "1", "Yes", "Yes"), (B, "2", "Yes", "No"), (B, "3", "Yes", None)],
        "campaignid string, sample string, successful_habitat_forward string, "
        "successful_habitat_backward string")
    got = rows_of(habitat.wrong_point_count(pts, sheet)
                  .select("layer", "sample", "points_annotated", "expected"))
    assert got == [("habitat", "2", 40, 20)]


def test_uploads_dealt_by_deployment_are_compared_where_they_are(spark):
    counts = spark.createDataFrame([("c", "s1", "F", "g", "a", 2.0), ("c", "s1", None, "g", "b", 1.0)],
                                   "campaignid string, sample string, family string, genus string, species string, count double")
    lengths = spark.createDataFrame([("c", "s1", None, "g", "b"), ("c", "s2", "F", "g", "a"), ("c", "s2", "F", "g", "a")],
                                    "campaignid string, opcode string, family string, genus string, species string")
    found = checks.lengths_without_count(checkpoint_dealt(lengths.repartition(3, "campaignid", "opcode")),
                                         checkpoint_dealt(counts.repartition(3, "campaignid", "sample")))
    assert [tuple(r) for r in found.collect()] == [("c", "s2", "F", "g", "a")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
