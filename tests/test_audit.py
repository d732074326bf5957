"""Per-campaign audit and staging, checked against the whole-table queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadrat.plans import queries
from quadrat.plans.audit import CHECK_ORDER
from quadrat.session import checkpoint_dealt

# Checks whose findings belong to one campaign, so a campaign's audit finds exactly its share.
CAMPAIGN_LOCAL = ("duplicate_samples", "periods_without_end", "wrong_period_length",
                  "points_without_number", "lengths_without_number", "over_rms", "over_precision",
                  "over_range", "length_outliers", "deep_plants", "malformed_sample_ids",
                  "samples_without_counts", "wrong_point_count")


def test_campaign_audit_counts_match_the_whole_table_checks(spark, data_root):
    folder = str(data_root / "sf0.001")
    audit = {(r["campaignid"], r["check_name"]): r["n_rows"]
             for r in queries.campaign_audit(spark, folder).collect()}
    for name in CAMPAIGN_LOCAL:
        whole = {r["campaignid"]: r["n"] for r in getattr(queries, name)(spark, folder)
                 .groupBy("campaignid").agg(F.count(F.lit(1)).alias("n")).collect()}
        mine = {c: n for (c, check), n in audit.items() if check == name and n}
        assert mine == whole, name
    dense = {r["campaignid"]: r["n"] for r in queries.complete_count(spark, folder)
             .groupBy("campaignid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {c: n for (c, check), n in audit.items() if check == "complete_count_rows" and n} == dense
    # Every check is listed: for each campaign, or once if its findings belong to none.
    campaigns = {r[0] for r in spark.read.parquet(f"{folder}/survey_samples.parquet").select("campaignid").distinct().collect()}
    listed = {name: {c for c, check in audit if check == name} for name in CHECK_ORDER}
    assert all(found == {None} or found >= campaigns for found in listed.values()), listed
    summary = {r["check_name"]: r["n_rows"] for r in queries.audit_summary(spark, folder).collect()}
    for name in ("synonyms_used", "missing_codes", "unmapped_labels", "lookup_key_conflicts"):
        assert audit[None, name] > 0 or summary[name] == 0, name


def test_staged_intermediates_reload_unchanged(spark, data_root):
    folder = str(data_root / "sf0.001")
    got = {r["table_name"]: tuple(r)[1:] for r in queries.stage_typed_intermediates(spark, folder).collect()}
    sizes = {"metadata": spark.read.parquet(f"{folder}/survey_samples.parquet").count(),
             "complete_count": queries.complete_count(spark, folder).count(),
             "complete_length": queries.complete_length(spark, folder).count()}
    assert got == {name: (n, n, 0, 0) for name, n in sizes.items()}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouping_a_dealt_checkpoint_shuffles_nothing(spark):
    rows = spark.createDataFrame([("c", "s1", "g", 1), ("c", "s2", "g", 2)], "campaignid string, sample string, genus string, n int")
    kept = checkpoint_dealt(rows.repartition(3, "campaignid", "sample"))
    assert "Exchange" not in plan_of(kept.groupBy("campaignid", "sample", "genus").count())
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
