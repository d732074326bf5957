"""End-to-end jobs write their outputs and report what they wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadrat.plans import jobs, queries


def _report(df) -> dict:
    return {(r["output"], r["part"], r["measure"]): r["n"] for r in df.collect()}


def test_synthesis_uploads_write_every_row_once(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    report = _report(jobs.synthesis_uploads(spark, tables, str(tmp_path), "test"))
    for kind, query in (("count", queries.count_upload), ("length", queries.length_upload),
                        ("metadata", queries.metadata_upload)):
        written = sum(n for (o, _, m), n in report.items() if o == kind and m == "rows_written")
        assert written == query(spark, tables).count()
    boss = spark.read.options(header="true").csv(str(tmp_path / "test_BOSS_count"))
    assert "period" in boss.columns and "sample" not in boss.columns
    assert any(m == "dropped_unknown_family" for (_, _, m) in report)


def test_label_and_habitat_jobs_write_one_folder_per_campaign(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    labels = _report(jobs.label_counts(spark, tables, str(tmp_path / "labels")))
    total = sum(n for (o, _, _), n in labels.items() if o == "benthos-count")
    assert total == queries.benthos_label_counts(spark, tables).count()
    upload = _report(jobs.habitat_upload(spark, tables, str(tmp_path / "upload")))
    relief = sum(n for (o, _, _), n in upload.items() if o == "benthos-relief")
    assert relief == queries.habitat_upload_relief(spark, tables).count()
    folders = {p.name for p in (tmp_path / "upload" / "benthos-count" / "batches").glob("*/*") if p.is_dir()}
    campaigns = {r[0] for r in queries.habitat_upload_benthos(spark, tables)
                 .select(F.concat(F.lit("campaign=id-"), "campaignid")).distinct().collect()}
    assert folders == campaigns


def test_audit_job_counts_match_the_audit_summary(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    written = {o: n for (o, _, _), n in _report(jobs.audit_job(spark, tables, str(tmp_path))).items()}
    summary = {r["check_name"]: r["n_rows"] for r in queries.audit_summary(spark, tables).collect()}
    assert {k: v for k, v in summary.items() if v} == written


def test_legacy_and_habitat_summary_jobs_write_every_row(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    legacy = _report(jobs.legacy_migration(spark, tables, str(tmp_path / "legacy")))
    for kind, query in (("metadata", queries.legacy_metadata_migration),
                        ("count", queries.legacy_count_migration),
                        ("length", queries.legacy_length_migration),
                        ("habitat", queries.legacy_habitat_migration)):
        written = sum(n for (o, _, _), n in legacy.items() if o == kind or kind == "length" and o == "withdrawn")
        assert written == query(spark, tables).count(), kind
    tidy = _report(jobs.habitat_summary(spark, tables, str(tmp_path / "tidy")))
    assert sum(n for (o, _, _), n in tidy.items() if o == "tidy_habitat") == \
        queries.habitat_summary(spark, tables).count()
