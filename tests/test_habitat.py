"""Habitat cover, relief statistics, depth bins and label lineages on small cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quadrat.functions.columns import depth_bin
from quadrat.operators import habitat
from tests.conftest import rows_of

LEVELS = ", ".join(f"level_{i} string" for i in range(1, 9))
BENTHOS = (f"campaignid string, sample string, caab_code string, {LEVELS}, family string, "
           "genus string, species string, count long")
RELIEF = f"campaignid string, sample string, caab_code string, {LEVELS}, count long"
C = "2024-04_Test_BOSS"

# All points, labels and scores in these tests are made up for the tests.


def b(level_2, level_3, count, sample="1"):
    return (C, sample, None, "Biota", level_2, level_3, None, None, None, None, None,
            None, None, None, count)


def test_habitat_cover_worked_example(spark):
    rows = [b("Macroalgae", None, 4), b("Sponges", None, 2), b("Substrate", "Unconsolidated (soft)", 3),
            b("Fishes", None, 5), b("Molluscs", None, 1)]
    cover = habitat.habitat_cover(spark.createDataFrame(rows, BENTHOS))
    got = {r["habitat"]: (r["count"], r["total_points_annotated"], r["share"]) for r in cover.collect()}
    assert got == {"Macroalgae": (4, 10, 0.4), "Seagrasses": (0, 10, 0.0),
                   "Sessile invertebrates": (2, 10, 0.2), "Consolidated (hard)": (0, 10, 0.0),
                   "Unconsolidated (soft)": (3, 10, 0.3), "reef": (6, 10, 0.6)}
    wide = habitat.habitat_cover_wide(spark.createDataFrame(rows, BENTHOS)).collect()[0]
    assert (wide["macroalgae"], wide["reef"], wide["seagrasses"]) == (4, 6, 0)


def test_only_unscorable_points_give_no_cover_rows(spark):
    cover = habitat.habitat_cover(spark.createDataFrame([b("Unscorable", None, 3)], BENTHOS))
    assert cover.count() == 0


def r(score, count, sample="1"):
    return (C, sample, None, "Physical", "Relief", None, None, score, None, None, None, count)


def test_relief_stats_worked_example(spark):
    got = habitat.relief_stats(spark.createDataFrame(
        [r("1", 2), r("4", 1), r(None, 3), r("2", 1, "2"), r("unscored", 1, "2"), r("3", 1, "3")],
        RELIEF))
    out = {x["sample"]: (x["mean_relief"], x["sd_relief"], x["n_points"]) for x in got.collect()}
    assert out["1"][0] == 2.0 and math.isclose(out["1"][1], math.sqrt(3)) and out["1"][2] == 3
    assert out["2"] == (None, None, 2)
    assert out["3"] == (3.0, None, 1)


def test_depth_bins_are_centred_and_right_closed(spark):
    df = spark.createDataFrame([(14.1,), (17.5,), (17.6,), (-2.4,), (2.5,)], "d double")
    assert [x[0] for x in df.select(depth_bin("d")).collect()] == [15.0, 15.0, 20.0, -0.0, 0.0]


def test_label_lineage_walk_handles_loops_and_missing_parents(spark):
    scheme = spark.createDataFrame(
        [(1, "Biota", None, "Biota"), (2, "Macroalgae", 1, "Biota > Macroalgae"),
         (3, "Kelp", 2, "Biota > Algae > Kelp"), (4, "Orphan", 99, "Orphan"),
         (5, "Loop A", 6, "Loop A"), (6, "Loop B", 5, "Loop B")],
        "id long, name string, parent_id long, lineage_names string")
    got = {x["id"]: (x["derived_lineage"], x["depth"], x["matches"])
           for x in habitat.label_lineage_check(scheme).collect()}
    assert got == {1: ("Biota", 1, True), 2: ("Biota > Macroalgae", 2, True),
                   3: ("Biota > Macroalgae > Kelp", 3, False), 4: (None, None, False),
                   5: (None, None, False), 6: (None, None, False)}


def test_resolved_points_force_unscorable_code(spark):
    pts = spark.createDataFrame(
        [(1, C, "1", "forward", "u1", "Unscorable", "no"), (2, C, "1", "forward", "u2", "Biota > Kelp", "no"),
         (3, C, "1", "forward", "zz", "Biota > Odd", None)],
        "point_id long, campaignid string, sample string, view string, label_uuid string, "
        "label_lineage_names string, relief_annotated string")
    scheme = spark.createDataFrame([("u1", None), ("u2", "54000001")], "uuid string, caab_code string")
    classes = spark.createDataFrame([("00000001", "Unscorable"), ("54000001", "Biota")],
                                    "caab_code string, level_1 string")
    classes = classes.select("caab_code", "level_1", *[F.lit(None).cast("string").alias(f"level_{i}")
                                                       for i in range(2, 9)],
                             *[F.lit(None).cast("string").alias(c) for c in ("family", "genus", "species")])
    got = rows_of(habitat.resolve_labels(pts, scheme, classes).select("point_id", "caab_code", "level_1"))
    assert got == [(1, "00000001", "Unscorable"), (2, "54000001", "Biota"), (3, None, None)]


def test_lineages_of_any_depth_loops_and_missing_parents(spark):
    names = [f"n{k}" for k in range(300)]
    rows = [(k, f"n{k}", k - 1 if k else None, " > ".join(names[: k + 1])) for k in range(300)]
    rows += [(400, "a", 401, "a"), (401, "b", 400, "b"), (402, "c", 401, "c"), (403, "d", 999, "d"), (404, "e", 404, "e")]
    got = habitat.label_lineage_check(spark.createDataFrame(rows, "id long, name string, parent_id long, lineage_names string"))
    for r in got.collect():
        expected = (r.lineage_names, r.id + 1, True) if r.id < 300 else (None, None, False)
        assert (r.derived_lineage, r.depth, r.matches) == expected
