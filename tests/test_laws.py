"""Laws the tables must obey, checked on the generated tables and on random small inputs."""

from __future__ import annotations

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrat.functions.columns import null_safe_join
from quadrat.operators import habitat
from quadrat.plans import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_zero_fill_preserves_totals_and_shape(spark, folder):
    dense = queries.complete_count(spark, folder)
    totals = queries.taxon_totals(spark, folder).where(F.col("family") != "Unknown")
    assert math.isclose(dense.agg(F.sum("count")).first()[0] or 0.0,
                        totals.agg(F.sum("total_maxn")).first()[0] or 0.0, rel_tol=1e-12)
    shape = (dense.groupBy("campaignid")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("sample").alias("samples"),
                  F.countDistinct("family", "genus", "species").alias("taxa"))
             .where(F.col("rows") != F.col("samples") * F.col("taxa")))
    assert shape.count() == 0
    lengths = queries.complete_length(spark, folder)
    kept = queries.length_upload(spark, folder)
    assert lengths.where("number = 1").count() <= kept.agg(F.sum(F.greatest("count", F.lit(0)))).first()[0]


def test_collapsed_maxn_is_the_largest_stage_maxn(spark, folder):
    by_stage = (queries.maxn_by_stage(spark, folder)
                .groupBy("campaignid", "sample", "family", "genus", "species")
                .agg(F.max("maxn").alias("best"), F.sum("maxn").alias("summed")))
    collapsed = queries.maxn_collapsed_stage(spark, folder)
    joined = null_safe_join(collapsed, by_stage, ["campaignid", "sample", "family", "genus", "species"],
                            "full")
    assert joined.where(~F.col("maxn").eqNullSafe(F.col("best"))).count() == 0
    assert joined.where(F.col("maxn") > F.col("summed")).count() == 0


def test_cover_shares_sum_to_at_most_one(spark, folder):
    cover = queries.habitat_cover(spark, folder).where(F.col("habitat") != "reef")
    over = cover.groupBy("campaignid", "sample").agg(F.sum("share").alias("s")).where("s > 1 + 1e-9")
    assert over.count() == 0


LEVELS = ", ".join(f"level_{i} string" for i in range(1, 9))
RELIEF = f"campaignid string, sample string, caab_code string, {LEVELS}, count long"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["0", "1", "2", "3", "4", "5"]), st.integers(1, 6)),
                min_size=1, max_size=8))
def test_weighted_relief_moments_equal_the_expanded_scores(spark, scores):
    rows = [("C", "1", None, None, None, None, None, s, None, None, None, n) for s, n in scores]
    got = habitat.relief_stats(spark.createDataFrame(rows, RELIEF)).collect()[0]
    expanded = [float(s) for s, n in scores for _ in range(n)]
    assert math.isclose(got["mean_relief"], statistics.fmean(expanded), rel_tol=1e-9)
    if len(expanded) > 1:
        assert math.isclose(got["sd_relief"], statistics.stdev(expanded), rel_tol=1e-6, abs_tol=1e-9)
    else:
        assert got["sd_relief"] is None
    assert got["n_points"] == len(expanded)


@settings(max_examples=12, deadline=None)
@given(st.data())
def test_length_vs_maxn_equals_comparing_the_dense_tables(spark, data):
    from quadrat.operators import zerofill
    campaigns, samples, taxa = ["A", "B"], [f"s{i}" for i in range(4)], [f"t{i}" for i in range(3)]
    count_ok = {(c, s) for c in campaigns for s in samples if data.draw(st.booleans())}
    length_ok = {(c, s) for c in campaigns for s in samples if data.draw(st.booleans())}
    positive = {(c, s, t): float(data.draw(st.integers(1, 5)))
                for (c, s) in sorted(count_ok) for t in taxa if data.draw(st.booleans())}
    measured = {(c, s, t): data.draw(st.integers(0, 3))
                for (c, s) in sorted(length_ok) for t in taxa if data.draw(st.booleans())}
    # Brute force: build both zero-filled tables and compare them pair by pair.
    count_taxa = {c: {t for (c2, _, t) in positive if c2 == c} for c in campaigns}
    length_taxa = {c: {t for (c2, _, t) in measured if c2 == c} for c in campaigns}
    dense_m = {(c, s, t): positive.get((c, s, t), 0.0) for (c, s) in count_ok for t in count_taxa[c]}
    dense_l = {(c, s, t): measured.get((c, s, t), 0) for (c, s) in length_ok for t in length_taxa[c]}
    want = sorted((k[0], k[1], k[2], dense_l.get(k, 0), dense_m.get(k))
                  for k in set(dense_m) | set(dense_l)
                  if k not in dense_m or dense_l.get(k, 0) != dense_m[k])

    def frame(rows, value, kind):
        return spark.createDataFrame(
            [(c, s, "F", "G", t, v) for (c, s, t), v in rows.items()],
            f"campaignid string, sample string, family string, genus string, species string, {value} {kind}")

    keys = "campaignid string, sample string"
    got = zerofill.length_vs_maxn(
        frame(positive, "count", "double"), frame(measured, "fish", "bigint"),
        spark.createDataFrame(sorted(count_ok), keys), spark.createDataFrame(sorted(length_ok), keys),
        rows_per_task=3)
    got = sorted((r["campaignid"], r["sample"], r["species"], r["length_maxn"], r["count"])
                 for r in got.collect())
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.data())
def test_count_matrix_equals_folding_the_dense_table(spark, data):
    from quadrat.operators import zerofill
    # Two made-up taxa share the display name "A B C d"; their counts add up in the matrix.
    taxa = [("A B", "C", "d"), ("A", "B C", "d"), ("F", "G", "h")]
    ok = [("X", f"s{i}") for i in range(3)] + [("Y", "s0")]
    positive = {(c, s) + t: float(data.draw(st.integers(1, 4)))
                for (c, s) in ok for t in taxa if c == "X" and data.draw(st.booleans())}
    names = {" ".join(t) for (c, s, *t) in positive}
    want = {}
    for c, s in ok:
        counts = {n: 0.0 for n in names} if c == "X" else {}
        for (c2, s2, *t), v in positive.items():
            if (c2, s2) == (c, s):
                counts[" ".join(t)] += v
        want[(c, s)] = (counts, sum(counts.values()))
    pos = spark.createDataFrame(
        [(c, s, f, g, sp, " ".join((f, g, sp)), v) for (c, s, f, g, sp), v in positive.items()],
        "campaignid string, sample string, family string, genus string, species string, "
        "scientific string, count double")
    got = {(r["campaignid"], r["sample"]): (r["counts"], r["total"])
           for r in zerofill.count_matrix(pos, spark.createDataFrame(ok, "campaignid string, sample string"))
           .collect()}
    assert got == want
