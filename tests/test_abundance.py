"""MaxN and frame totals on small hand-built annotations, including awkward rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.operators import abundance
from tests.conftest import rows_of

POINTS = ("campaignid string, sample string, filename string, period string, periodtime double, "
          "frame long, family string, genus string, species string, number string, stage string, "
          "comment string")
SAMPLES = "campaignid string, sample string, successful_count string"
C = "2024-04_Test_stereo-BRUVs"

# All annotations, deployments and taxa in these tests are made up for the tests.


def pt(sample, frame, species, number, stage="AD", family="Labridae", genus="Coris",
       filename="a.mp4", periodtime=1.0):
    return (C, sample, filename, "1", periodtime, frame, family, genus, species, number, stage, None)


def test_number_text_is_read_only_when_plain(spark):
    rows = [pt("1", 1, "auricularis", n) for n in ("2", " 3 ", "1.5")]
    rows += [pt("1", 2, "auricularis", n) for n in ("2", "12f")]
    rows += [pt("1", 3, "auricularis", n) for n in ("4", None)]
    rows += [pt("1", 4, "auricularis", "NA")]
    got = {r["frame"]: (r["total"], r["n_rows"])
           for r in abundance.frame_totals(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == {1: (6.5, 3), 2: (None, 2), 3: (None, 2), 4: (None, 1)}


def test_placeholder_species_add_up_within_a_frame(spark):
    rows = [pt("1", 1, "sp", "2"), pt("1", 1, "sp1", "3"), pt("1", 1, "spp", "1"),
            pt("1", 1, "sp10", "1")]
    out = abundance.frame_totals(spark.createDataFrame(rows, POINTS)).collect()
    assert [(r["species"], r["total"], r["n_rows"]) for r in out] == [("spp", 7.0, 4)]


def test_maxn_by_stage_gates_on_exact_yes_and_drops_zero(spark):
    rows = [pt("1", 1, "a", "2"), pt("1", 2, "a", "5"), pt("1", 2, "a", "1"),
            pt("2", 1, "a", "3"), pt("3", 1, "a", "4"), pt("1", 3, "b", "0"),
            pt("1", 1, "c", None)]
    samples = spark.createDataFrame([(C, "1", "Yes"), (C, "2", "yes"), (C, "3", "Y")], SAMPLES)
    out = abundance.maxn_by_stage(spark.createDataFrame(rows, POINTS), samples)
    assert rows_of(out.select("sample", "species", "maxn")) == [("1", "a", 6.0)]


def test_collapsed_stage_takes_largest_single_stage_total(spark):
    rows = [pt("1", 1, "a", "3", stage="AD"), pt("1", 1, "a", "2", stage="J"),
            pt("1", 2, "a", "4", stage="J")]
    samples = spark.createDataFrame([(C, "1", "Yes")], SAMPLES)
    out = abundance.maxn_collapsed_stage(spark.createDataFrame(rows, POINTS), samples).collect()
    assert [(r["stage"], r["maxn"]) for r in out] == [("AD", 4.0)]


def test_peak_frame_ties_go_to_first_frame(spark):
    rows = [pt("1", 9, "a", "3", filename="b.mp4"), pt("1", 7, "a", "3", filename="a.mp4"),
            pt("1", 5, "a", "3", filename="a.mp4", periodtime=2.0), pt("1", 4, "a", "1")]
    out = abundance.maxn_peak_frame(spark.createDataFrame(rows, POINTS)).collect()
    assert [(r["filename"], r["periodtime"], r["frame"], r["maxn"]) for r in out] == \
        [("a.mp4", 1.0, 7, 3.0)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.sampled_from(["AD", "J"])),
                min_size=1, max_size=25))
def test_maxn_never_exceeds_summed_number(spark, obs):
    rows = [pt("1", frame, "a", str(n), stage=stage) for frame, n, stage in obs]
    samples = spark.createDataFrame([(C, "1", "Yes")], SAMPLES)
    points = spark.createDataFrame(rows, POINTS)
    got = {r["stage"]: r["maxn"] for r in abundance.maxn_by_stage(points, samples).collect()}
    for stage in ("AD", "J"):
        per_frame = {}
        for frame, n, s in obs:
            if s == stage:
                per_frame[frame] = per_frame.get(frame, 0) + n
        best = max(per_frame.values(), default=0)
        assert got.get(stage, 0.0) == (best if best > 0 else 0.0)
        assert got.get(stage, 0.0) <= sum(n for _, n, s in obs if s == stage)


def test_annotations_are_dealt_once_and_to_as_many_tasks_as_they_need(spark):
    points = spark.createDataFrame([pt(str(k % 20), k, "a", "1") for k in range(100)], POINTS)
    assert abundance.by_deployment(points, rows_per_task=10).rdd.getNumPartitions() == 11
    plan = abundance.maxn_by_stage(points)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
