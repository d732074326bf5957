"""Comparisons on small made-up surveys, with results worked out by hand."""

from __future__ import annotations

import math

from itertools import combinations

from quadrat.operators import abundance, comparisons
from tests.conftest import rows_of
from tests.test_abundance import POINTS

SHEET = "campaignid string, sample string, status string, successful_count string"


def test_zone_means_count_absence_and_leave_out_unclear_zones(spark):
    sheet = spark.createDataFrame(
        [("c", "1", "Fished", "Yes"), ("c", "1", " FISHED", "Yes"), ("c", "2", "fished", "Yes"), ("c", "3", "no take", "Yes"),
         ("c", "4", "Fished", "Yes"), ("c", "4", "No-Take", "Yes"), ("c", "5", None, "Yes"), ("c", "6", "Fished", "No"), ("c", None, "Fished", "Yes")], SHEET)
    positive = spark.createDataFrame([("c", s, "F", "G", t, n) for s, t, n in (("1", "a", 4.0), ("3", "b", 2.0), ("4", "a", 9.0), ("5", "e", 1.0))],
                                     "campaignid string, sample string, family string, genus string, species string, count double")
    zones = comparisons.sample_zones(sheet)
    assert rows_of(zones.where("status IS NULL").select("sample")) == [("4",), ("5",)]
    found = comparisons.status_abundance(positive, zones).select("status", "species", "n_samples", "n_present", "mean_count")
    assert rows_of(found) == [("Fished", "a", 2, 1, 2.0), ("Fished", "b", 2, 0, 0.0), ("Fished", "e", 2, 0, 0.0),
                              ("No-take", "a", 1, 0, 0.0), ("No-take", "b", 1, 1, 2.0), ("No-take", "e", 1, 0, 0.0)]


def test_soak_time_equals_maxn_of_the_rows_up_to_each_minute(spark):
    rows = [("c", "1", "a", "P1", t, k, "F", "G", s, n, "AD", None) for k, (t, s, n) in enumerate(
        [(0.0, "a", "1"), (1.0, "a", "2"), (1.01, "a", "1"), (2.5, "a", "5"), (2.5, "b", "3"), (59.9, "b", "4"),
         (75.0, "a", "9"), (None, "e", "2"), (float("nan"), "b", "8")])]
    points = spark.createDataFrame(rows, POINTS)
    sheet = spark.createDataFrame([("c", "1", None, "Yes")], SHEET)
    found = {r["minute"]: r for r in comparisons.maxn_by_soak_time(points, sheet).collect()}
    full = sum(r["maxn"] for r in abundance.maxn_by_stage(points, sheet).collect())
    assert sorted(found) == list(range(1, 61)) and full == 19
    for minute in (1, 2, 3, 59, 60):
        until = abundance.maxn_by_stage(points.where(f"periodtime <= {minute} AND NOT isnan(periodtime)"), sheet).collect()
        want = sum(r["maxn"] for r in until)
        assert (found[minute]["n_reached"], found[minute]["maxn_sum"], found[minute]["maxn_share"]) == (len(until), want, want / full)


def test_upload_by_flag_counts_a_deployment_under_each_of_its_values(spark):
    sheet = spark.createDataFrame([("c", "1", "", "Yes"), ("c", "1", "", "Y"), ("c", "2", "", None), ("c", "2", "x", None), ("c", None, "", "Yes"), ("c", "3", "", "Y")], SHEET)
    upload = spark.createDataFrame([("c", "1", 2.0), ("c", "1", 3.0), ("c", "2", 1.0)], "campaignid string, sample string, count double")
    assert rows_of(comparisons.upload_by_success_flag(upload, sheet).drop("campaignid")) == [("Y", 2, 2, 5.0), ("Yes", 1, 2, 5.0), (None, 1, 1, 1.0)]


TAXA = "campaignid string, sample string, family string, genus string, species string, count double"


def test_change_counts_taxa_of_either_survey_and_skips_other_methods(spark):
    counts = [("2014-12_Reef_BRUV", "1", "gone", 4.0), ("2014-12_Reef_BRUV", "1", "gone", 6.0), ("2014-12_Reef_BRUV", "2", "both", 2.0),
              ("2019-01_Reef_BRUV", "1", "both", 3.0), ("2019-01_Reef_BRUV", "9", "both", 99.0), ("2024-01_Reef_BRUV", "1", "new", 1.0),
              ("2020-01_Reef_BOSS", "1", "both", 5.0), ("nodate", "1", "both", 5.0)]
    deployments = [("2014-12_Reef_BRUV", "1"), ("2014-12_Reef_BRUV", "2"), ("2019-01_Reef_BRUV", "1"), ("2024-01_Reef_BRUV", "1"), ("2020-01_Reef_BOSS", "1"), ("nodate", "1")]
    found = comparisons.abundance_change(spark.createDataFrame([(c, s, "F", "G", t, n) for c, s, t, n in counts], TAXA),
                                         spark.createDataFrame(deployments, "campaignid string, sample string")).drop("family", "genus")
    assert rows_of(found) == [("2019-01_Reef_BRUV", "2014-12_Reef_BRUV", "both", 1, 2, 3.0, 1.0, 2.0), ("2019-01_Reef_BRUV", "2014-12_Reef_BRUV", "gone", 1, 2, 0.0, 3.0, -3.0),
                              ("2024-01_Reef_BRUV", "2019-01_Reef_BRUV", "both", 1, 1, 0.0, 3.0, -3.0), ("2024-01_Reef_BRUV", "2019-01_Reef_BRUV", "new", 1, 1, 1.0, 0.0, 1.0)]


def test_lengths_by_zone_compare_medians_and_distributions(spark):
    fish = [("1", "a", 100.0), ("1", "a", 200.0), ("2", "a", 200.0), ("2", "a", 300.0), ("2", "a", None), ("2", "a", float("nan")), ("1", "b", 5.0), ("3", "b", 5.0)]
    zones = spark.createDataFrame([("c", "1", "Fished"), ("c", "2", "No-take"), ("c", "3", None)], "campaignid string, sample string, status string")
    found = comparisons.length_by_zone(spark.createDataFrame([("c", s, "F", "G", t, x) for s, t, x in fish], TAXA.replace("count", "length_mm")), zones)
    assert rows_of(found) == [("c", "F", "G", "a", 2, 2, 100.0, 200.0, 0.5)]


def test_taxa_by_effort_is_the_mean_over_all_choices(spark):
    seen = {"1": "ab", "2": "a", "3": "", "4": "acd", "5": "d"}
    deployments = [("c", s) for s in seen] + [("none", "1"), ("none", "2")]
    positive = spark.createDataFrame([("c", s, "F", "G", t, 1.0) for s, taxa in seen.items() for t in taxa], TAXA)
    found = {(r[0], r[1]): r[2] for r in comparisons.taxa_by_effort(positive, spark.createDataFrame(deployments, "campaignid string, sample string")).collect()}
    want = {("none", 1): 0, ("none", 2): 0}
    for n in range(1, 6):
        choices = list(combinations(seen.values(), n))
        want["c", n] = sum(len(set("".join(choice))) for choice in choices) / len(choices)
    assert found.keys() == want.keys() and all(abs(found[k] - want[k]) < 1e-12 for k in want)


def test_effort_curve_needs_no_ordered_window_and_stays_exact(spark):
    n_all, counts = 60, {"a": 1, "b": 7, "c": 7, "d": 60}
    deployments = spark.createDataFrame([("c", str(k)) for k in range(n_all)] + [("none", "1")], "campaignid string, sample string")
    positive = spark.createDataFrame([("c", str(k), "F", "G", name) for name, n in counts.items() for k in range(n)],
                                     "campaignid string, sample string, family string, genus string, species string")
    curve = comparisons.taxa_by_effort(positive, deployments)
    assert "Window" not in curve._jdf.queryExecution().executedPlan().toString()
    found = {(r["campaignid"], r["n_samples"]): r["expected_taxa"] for r in curve.collect()}
    assert found.pop(("none", 1)) == 0 and len(found) == n_all
    for (_, n), taxa in found.items():
        assert abs(taxa - sum(1 - math.comb(n_all - k, n) / math.comb(n_all, n) for k in counts.values())) < 1e-9
