"""Approximate summaries within their error bounds, and the shape of the physical plans."""

from __future__ import annotations

import math

import duckdb
import pytest

from quadrat.plans import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_samples_per_taxon_within_five_percent(spark, data_root, folder):
    root = str(data_root / folder)
    got = {(r[0], r[1], r[2]): r[3] for r in queries.approx_samples_per_taxon(spark, root).collect()}
    exact = duckdb.sql(f"""
        SELECT family, genus, species, count(DISTINCT (campaignid, sample))
        FROM read_parquet('{root}/frame_points.parquet') GROUP BY ALL""").fetchall()
    assert set(got) == {(a, b, c) for a, b, c, _ in exact}
    for a, b, c, n in exact:
        assert abs(got[(a, b, c)] - n) <= 0.05 * n, (a, b, c, got[(a, b, c)], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_length_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    root = str(data_root / folder)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5])
           for r in queries.approx_length_quantiles(spark, root).collect()}
    groups = duckdb.sql(f"""
        SELECT family, genus, species, list(length_mm ORDER BY length_mm)
        FROM read_parquet('{root}/stereo_lengths.parquet')
        WHERE kind = 'length' AND length_mm IS NOT NULL AND NOT isnan(length_mm)
        GROUP BY ALL""").fetchall()
    assert set(got) == {(a, b, c) for a, b, c, _ in groups}
    for a, b, c, values in groups:
        n, p50, p90 = got[(a, b, c)]
        assert n == len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (a, b, c, q, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["count_upload", "complete_count", "length_vs_maxn", "habitat_summary",
                                  "count_length_reconciliation", "out_of_region_taxa"])
def test_plans_stay_in_the_jvm_without_cross_joins(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scans_read_only_the_columns_they_need(spark, data_root):
    df = queries.maxn_by_stage(spark, str(data_root / "sf0.001"))
    scans = [line for line in _plan(df).split("\n")
             if "FileScan parquet" in line and "frame_points" in line]
    assert scans and all("comment" not in s and "period," not in s for s in scans)
