"""End-to-end jobs: build the archive's tables from the survey tables and write them.

Each job reads the survey tables under one folder, writes its outputs under
another (header CSV, ``NA`` for missing values) and returns a small report
DataFrame of what it wrote or found.  Quality findings are written beside the
uploads and counted in the report; no finding stops a job.

Run one from the command line::

    python -m quadrat.plans.jobs synthesis <tables-folder> <output-folder> [name [Yes,Y]]
    python -m quadrat.plans.jobs ingest <exports-folder> <tables-folder> [habitat=<labels.csv> relief=<labels.csv> ...]

with ``ingest``, ``synthesis``, ``labels``, ``habitat``, ``habitat-summary``, ``legacy`` or ``audit``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.columns import FLAG_YES, method_of, parse_number
from quadrat.operators import habitat
from quadrat.plans import audit, legacy, uploads
from quadrat.sources import exports
from quadrat.sources.exports import NA_TEXT, write_csv, write_per_campaign, write_per_method
from quadrat.sources.tables import SurveyTables


def _count_by(df: DataFrame, output: str, part: F.Column, measure: str) -> DataFrame:
    return (df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(output).alias("output"), F.col("part").cast("string"),
                    F.lit(measure).alias("measure"), "n"))


def _written_rows(spark: SparkSession, written: str | DataFrame, output: str, part: str | F.Column) -> DataFrame:
    """Rows of a written CSV set, given by its path or as read back, counted per ``part``."""
    back = spark.read.options(header="true", nullValue=NA_TEXT).csv(written) if isinstance(written, str) else written
    return _count_by(back, output, F.col(part) if isinstance(part, str) else part, "rows_written")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def synthesis_uploads(spark: SparkSession, tables: str, folder: str, name: str = "synthesis",
                      accept: str = FLAG_YES) -> DataFrame:
    """Count, length and metadata uploads of every campaign, one CSV set per survey method.

    ``accept`` lists the spellings of the success flags, separated by commas, that let a deployment in.
    The sample column is written as ``opcode`` for baited video and ``period``
    for drop cameras.  The report gives rows written per upload and method,
    and rows dropped because their family is unknown.
    """
    t = SurveyTables(spark, tables)
    count, count_dropped = uploads.count_upload_parts(t.frame_points, t.survey_samples,
                                                      t.taxon_synonyms, t.taxa_traits, accept.split(","))
    length, length_dropped = uploads.length_upload_parts(t.stereo_lengths, t.survey_samples,
                                                         t.taxon_synonyms, t.taxa_traits, accept.split(","))
    report = []
    for kind, df, sample_col in (("count", count, "sample"), ("length", length, "opcode"),
                                 ("metadata", uploads.metadata_upload(t.survey_samples), "sample")):
        for method, path in write_per_method(df, folder, name, kind, sample_col).items():
            report.append(_written_rows(spark, path, kind, F.lit(method)))
    report.append(_count_by(count_dropped, "count", method_of(), "dropped_unknown_family"))
    report.append(_count_by(length_dropped, "length", method_of(), "dropped_unknown_family"))
    return _union(report)


def _campaigns(t: SurveyTables) -> DataFrame:
    """Every campaign that the tables know, with seabed points or without."""
    return t.survey_samples.select("campaignid").union(t.seabed_points.select("campaignid")).distinct()


def label_counts(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Benthos and relief point counts per campaign, and the label lineages without a code.

    Each campaign's counts go to their own folder of a campaign store; a rerun
    replaces the campaigns of ``tables``, those that lost all their points included,
    and leaves others as they are.
    """
    t = SurveyTables(spark, tables)
    resolved = habitat.resolve_labels(t.seabed_points, t.label_scheme, t.benthic_classes)
    base = folder.rstrip("/")
    benthos = write_per_campaign(habitat.benthos_counts(resolved), base, "benthos-count", _campaigns(t))
    relief = write_per_campaign(habitat.relief_counts(resolved), base, "benthos-relief", _campaigns(t))
    unmapped = write_csv(habitat.unmapped_labels(resolved), f"{base}/checks/unmapped_labels")
    return _union([_written_rows(spark, benthos, "benthos-count", "campaignid"),
                   _written_rows(spark, relief, "benthos-relief", "campaignid"),
                   _written_rows(spark, unmapped, "unmapped_labels", "layer")])


def habitat_upload(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """The archive's habitat and relief uploads, after the point-count and coverage checks.

    The two checks are written first, under ``checks/``; the uploads follow,
    one folder of a campaign store per campaign, with the sample column written as ``opcode``.
    """
    t = SurveyTables(spark, tables)
    base = folder.rstrip("/")
    written = [
        write_csv(habitat.wrong_point_count(t.seabed_points, t.survey_samples),
                  f"{base}/checks/wrong_point_count"),
        write_csv(habitat.habitat_metadata_coverage(t.seabed_points, t.survey_samples),
                  f"{base}/checks/habitat_metadata_coverage"),
    ]
    resolved = habitat.resolve_labels(t.seabed_points, t.label_scheme, t.benthic_classes)
    benthos = write_per_campaign(habitat.habitat_upload_benthos(resolved), base, "benthos-count", _campaigns(t))
    relief = write_per_campaign(habitat.habitat_upload_relief(resolved), base, "benthos-relief", _campaigns(t))
    return _union([_written_rows(spark, written[0], "wrong_point_count", "layer"),
                   _written_rows(spark, written[1], "habitat_metadata_coverage", "layer"),
                   _written_rows(spark, benthos, "benthos-count", "campaignid"),
                   _written_rows(spark, relief, "benthos-relief", "campaignid")])


def habitat_summary(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """The tidy habitat table (sheet rows with cover and relief), after the coverage check."""
    t = SurveyTables(spark, tables)
    base = folder.rstrip("/")
    coverage = write_csv(habitat.habitat_metadata_coverage(t.seabed_points, t.survey_samples),
                         f"{base}/checks/habitat_metadata_coverage")
    resolved = habitat.resolve_labels(t.seabed_points, t.label_scheme, t.benthic_classes)
    cover = habitat.habitat_cover(habitat.benthos_counts(resolved))
    relief = habitat.relief_stats(habitat.relief_counts(resolved))
    tidy = write_csv(habitat.habitat_summary(t.survey_samples, cover, relief), f"{base}/tidy_habitat")
    return _union([_written_rows(spark, coverage, "habitat_metadata_coverage", "layer"),
                   _written_rows(spark, tidy, "tidy_habitat", "habitat")])


def legacy_migration(spark: SparkSession, tables: str, folder: str, campaign: str = legacy.LEGACY_CAMPAIGN) -> DataFrame:
    """The oldest campaign's metadata, count, length and habitat uploads in the current form.

    Its listed corrections are applied first: patches of the sheet, and
    lengths that are withdrawn.  What was withdrawn, and the corrections that
    match nothing, are written under ``checks/``.
    """
    t = SurveyTables(spark, tables)
    base, part = folder.rstrip("/"), F.col("campaignid") == campaign
    lengths = legacy.legacy_length_migration(t.stereo_lengths.where(part), t.taxon_synonyms, t.taxa_traits)
    outputs = legacy.corrected_uploads(t.legacy_samples, t.legacy_patches, t.legacy_exclusions, lengths) | {
        "count": legacy.legacy_count_migration(t.legacy_maxn, t.taxon_synonyms, t.taxa_traits),
        "habitat": legacy.legacy_habitat_migration(t.seabed_points.where(part), t.legacy_samples),
    }
    uploads_written = ("metadata", "count", "length", "habitat")
    return _union([_written_rows(spark, write_csv(df, f"{base}/{kind if kind in uploads_written else f'checks/{kind}'}"), kind, "campaignid")
                   for kind, df in outputs.items()])


def audit_job(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Every quality check's findings written under ``checks/``, and their counts."""
    t = SurveyTables(spark, tables)
    found = audit.run_checks(audit.Survey.from_tables(t))
    base = folder.rstrip("/")
    return _union([_written_rows(spark, write_csv(df, f"{base}/checks/{name}"), name, F.lit("all"))
                   for name, df in found.items()])


def ingest_exports(spark: SparkSession, exports_folder: str, folder: str,
                   labels: list[tuple[str, str]] | None = None) -> DataFrame:
    """The survey tables that campaign exports hold, from a folder of them.

    Seabed labels become ``seabed_points``: those of files named for their
    campaign and layer, and ``labels``, further exports given as their layer
    (``habitat`` or ``relief``) and path.
    """
    readers = {"survey_samples": exports.read_metadata, "frame_points": exports.read_points,
               "stereo_lengths": exports.read_lengths, "video_periods": exports.read_periods}
    tables = {table: reader(spark, exports_folder) for table, reader in readers.items()}
    seabed = [exports.read_label_exports(spark, exports_folder, layer) for layer in exports.LAYER_MARKS]
    seabed = [df for df in seabed if df is not None] + [
        exports.as_table(exports.read_label_export(spark, path, layer=layer), exports.SEABED_COLUMNS) for layer, path in labels or ()]
    if seabed:
        tables["seabed_points"] = _union(seabed)
    report = []
    for table, df in tables.items():
        if df is not None:
            path = f"{folder.rstrip('/')}/{table}.parquet"
            df.write.mode("overwrite").parquet(path)
            report.append(_count_by(spark.read.parquet(path), table, F.col("campaignid"), "rows_written"))
    if not report:
        raise ValueError(f"no campaign exports under {exports_folder}")
    return _union(report)


def loaded_deployments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and individuals of each deployment in the survey tables that an ingest wrote under ``folder``."""
    t = SurveyTables(spark, folder)
    points, lengths = t.frame_points, uploads.length_rows(t.stereo_lengths).withColumn("sample", F.col("opcode"))
    layers = habitat.point_layers(t.seabed_points)
    parts = {"samples": (t.survey_samples, None), "points": (points, parse_number("number")), "lengths": (lengths, F.col("number")),
             "periods": (t.video_periods, None)} | {name: (layers.where(F.col("layer") == name), None) for name in exports.LAYER_MARKS}
    return _union([df.groupBy(F.lit(name).alias("table_name"), "campaignid", "sample").agg(
        F.count("*").alias("n_rows"), F.sum(F.lit(None) if number is None else number).cast("double").alias("individuals")) for name, (df, number) in parts.items()])


JOBS = {
    "ingest": ingest_exports,
    "synthesis": synthesis_uploads,
    "labels": label_counts,
    "habitat": habitat_upload,
    "habitat-summary": habitat_summary,
    "legacy": legacy_migration,
    "audit": audit_job,
}


def main(argv: list[str]) -> None:
    if len(argv) < 3 or argv[0] not in JOBS:
        raise SystemExit(f"usage: python -m quadrat.plans.jobs {{{','.join(JOBS)}}} "
                         "<tables-folder> <output-folder> [name]")
    from quadrat.session import build_session
    spark = build_session(app_name=f"quadrat-{argv[0]}")
    job = JOBS[argv[0]]
    if argv[0] == "ingest":
        report = job(spark, argv[1], argv[2], [tuple(label.split("=", 1)) for label in argv[3:]])
    else:
        report = job(spark, *argv[1:5]) if argv[0] == "synthesis" else job(spark, argv[1], argv[2])
    report.show(200, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
