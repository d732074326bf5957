"""Readers for annotation-tool exports and writers for archive uploads.

Exports are one file per campaign named ``<campaignid>_<Kind>.<ext>``: a
deployment sheet (``_metadata.csv``), frame annotations (``_Points.txt``),
stereo lengths (``_Lengths.txt``, ``_3DPoints.txt``) and periods
(``_Period.txt``); the ``.txt`` files are tab-separated and unquoted.
Headers drift between campaigns, and a multi-file CSV scan binds columns by
position, so files are grouped by header, each group is scanned once, and the
groups are stacked by column name.  The campaign id comes from the file name.

Uploads are written as header CSV with missing values as ``NA``, one folder
per survey method or per campaign.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quadrat.functions.columns import ensure_columns, method_of, numeric_text
from quadrat.sources.campaign_store import read_store, replace_campaigns

NA_TEXT = "NA"

CSV_WRITE_OPTIONS = {
    "header": "true", "nullValue": NA_TEXT, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "nullValue": NA_TEXT, "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
TAB_READ_OPTIONS = {"header": "true", "sep": "\t", "quote": "", "escape": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Sample column name used by each survey method in upload files.
SAMPLE_COLUMN_BY_METHOD = {"stereo-BRUVs": "opcode", "BOSS": "period"}


def snake_case(name: str) -> str:
    """Lower snake case: ``Label.Lineage Names`` -> ``label_lineage_names``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def rename_first_present(df: DataFrame, aliases: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rename each target from the first of its alternative source names that is present."""
    for target, sources in aliases.items():
        for src in sources:
            if src in df.columns:
                if src != target:
                    df = df.withColumnRenamed(src, target)
                break
    return df


# A campaign id inside a file name: year and month, place, method.
CAMPAIGN_IN_NAME = re.compile(r"\d{4}-\d{2}_.*$")


def list_exports(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """The file of each campaign among ``*<suffix>`` under ``folder`` (recursively): path to campaign id.

    The suffix matches in any case.  Only file paths are read (the binary-file
    source skips content that is not selected).  Of a campaign exported twice,
    also under a prefixed name, the plainest name counts, then the first folder.
    """
    any_case = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)
    paths = (spark.read.format("binaryFile")
             .option("pathGlobFilter", f"*{any_case}")
             .option("recursiveFileLookup", "true")
             .load(folder).select("path", "_metadata.file_name").collect())
    chosen: dict[str, str] = {}
    for path, name in sorted(paths, key=lambda row: (len(row[1]), row[0])):
        stem = name[: -len(suffix)]
        found = CAMPAIGN_IN_NAME.search(stem)
        chosen.setdefault(found[0] if found else stem, path)
    return {path: campaign for campaign, path in sorted(chosen.items())}


def read_headers(spark: SparkSession, paths: list[str], options: dict[str, str]) -> dict[str, tuple[str, ...]]:
    """The column names in each file's first line; no more of a file is read, however large it is."""
    quote = options.get("quote") or None

    @inheritable_thread_target(spark)
    def header(path: str) -> tuple[str, ...]:
        first = spark.read.text(path).where("_metadata.file_block_start = 0").head()
        if first is None:
            return ()
        return tuple(next(csv.reader([first["value"].removeprefix("\ufeff")], delimiter=options.get("sep", ","), quotechar=quote,
                                     quoting=csv.QUOTE_MINIMAL if quote else csv.QUOTE_NONE)))

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(paths, pool.map(header, paths), strict=True))


def copy_first_present(df: DataFrame, sources: dict[str, tuple[str, ...]]) -> DataFrame:
    """Add each absent target as a copy of the first of its source columns that is present."""
    for target, names in sources.items():
        if target not in df.columns:
            present = [n for n in names if n in df.columns]
            if present:
                df = df.withColumn(target, F.col(present[0]))
    return df


def read_exports(spark: SparkSession, folder: str, suffix: str, options: dict[str, str],
                 renames: dict[str, tuple[str, ...]] | None = None,
                 copies: dict[str, tuple[str, ...]] | None = None) -> DataFrame | None:
    """Stack every ``*<suffix>`` export by column name, with ``campaignid`` from the file name.

    ``renames`` maps a canonical column to its alternative names; it is applied
    to each group of files sharing a header before the groups are stacked, so
    campaigns that name a column differently still land in one column.
    ``copies`` fills a still-absent column from another that must also stay,
    such as a drop camera's sample id, which is its period label.
    """
    campaigns = list_exports(spark, folder, suffix)
    if not campaigns:
        return None
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in read_headers(spark, list(campaigns), options).items():
        if header:
            groups.setdefault(header, []).append(path)
    stem = F.regexp_extract("_metadata.file_name", rf"(?i)^(.*){re.escape(suffix)}$", 1)
    dated = F.regexp_extract(stem, CAMPAIGN_IN_NAME.pattern, 0)
    out = None
    for header, members in groups.items():
        part = (spark.read.options(**options)
                .schema(StructType([StructField(name, StringType()) for name in header])).csv(members))
        part = copy_first_present(rename_first_present(clean_names(part), renames or {}),
                                  copies or {}).withColumn("campaignid", F.when(dated != "", dated).otherwise(stem))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# Columns of the survey tables that exports fill; absent ones are NULL.
SAMPLE_COLUMNS = {
    "campaignid": "string", "sample": "string", "latitude_dd": "double", "longitude_dd": "double",
    "date_time": "string", "site": "string", "location": "string", "status": "string", "depth_m": "double",
    "observer_count": "string", "observer_length": "string", "successful_count": "string",
    "successful_length": "string", "successful_habitat_forward": "string",
    "successful_habitat_backward": "string", "comment": "string"}
POINT_COLUMNS = {
    "campaignid": "string", "sample": "string", "filename": "string", "period": "string", "periodtime": "double",
    "frame": "long", "family": "string", "genus": "string", "species": "string", "number": "string",
    "stage": "string", "comment": "string"}
LENGTH_COLUMNS = {
    "campaignid": "string", "opcode": "string", "sample": "string", "kind": "string", "filename_left": "string",
    "frame_left": "long", "period": "string", "periodtime": "double", "length_mm": "double",
    "precision_mm": "double", "rms_mm": "double", "range_mm": "double", "family": "string", "genus": "string",
    "species": "string", "number": "long", "stage": "string", "activity": "string", "comment": "string"}
PERIOD_COLUMNS = {
    "campaignid": "string", "sample": "string", "period_index": "int", "period": "string",
    "filename_start": "string", "frame_start": "long", "time_start": "double", "filename_end": "string",
    "frame_end": "long", "time_end": "double", "has_end": "int"}


def as_table(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with exactly ``columns``, text that is no number read as NULL in numeric ones."""
    df = ensure_columns(df, columns)
    return df.select(*[F.col(name) if kind == "string" or dict(df.dtypes)[name] != "string"
                       else numeric_text(name).cast(kind).alias(name) for name, kind in columns.items()])


def named(sample: Column) -> Column:
    """A deployment's id; empty text and ``NA`` name none."""
    return F.when(~sample.isin("", NA_TEXT), sample)


# What names a deployment in annotation exports: the recording for baited video, the period for drop
# cameras, which film many deployments in one recording.  A file without its method's column has the other.
DEPLOYMENT_SOURCES = {"recording": ("op_code", "period"), "interval": ("period", "op_code")}


def deployment(df: DataFrame) -> DataFrame:
    """Annotation exports with the ``sample`` that each row belongs to."""
    df = ensure_columns(df, dict.fromkeys(DEPLOYMENT_SOURCES, "string"))
    return df.withColumn("sample", named(F.when(method_of("campaignid") == "BOSS", F.col("interval")).otherwise(F.col("recording"))))


def read_metadata(spark: SparkSession, folder: str, suffix: str = "_metadata.csv") -> DataFrame | None:
    """Deployment sheets of every campaign: the survey table's columns typed, any others as text."""
    df = read_exports(spark, folder, suffix, CSV_READ_OPTIONS,
                      {"sample": ("sample", "opcode", "op_code", "period")})
    if df is None:
        return None
    others = [name for name in df.columns if name not in SAMPLE_COLUMNS]
    return as_table(ensure_columns(df, {"sample": "string"}).withColumn("sample", named(F.col("sample"))), SAMPLE_COLUMNS | dict.fromkeys(others, "string"))


# Names of the annotation tool's columns, after snake-casing.
ANNOTATION_RENAMES = {"op_code": ("op_code", "opcode"), "periodtime": ("period_time",),
                      "length_mm": ("length",), "precision_mm": ("precision",), "rms_mm": ("rms",),
                      "range_mm": ("range",)}


def _read_annotations(spark: SparkSession, folder: str, suffix: str) -> DataFrame | None:
    df = read_exports(spark, folder, suffix, TAB_READ_OPTIONS, ANNOTATION_RENAMES, DEPLOYMENT_SOURCES)
    return None if df is None else deployment(df)


def read_points(spark: SparkSession, folder: str) -> DataFrame | None:
    """Frame annotations of every campaign (``_Points.txt``); ``number`` stays text."""
    df = _read_annotations(spark, folder, "_Points.txt")
    return None if df is None else as_table(df, POINT_COLUMNS)


def read_lengths(spark: SparkSession, folder: str) -> DataFrame | None:
    """Stereo lengths and 3D points together; header-only files add no rows."""
    parts = [(_read_annotations(spark, folder, suffix), kind)
             for suffix, kind in (("_Lengths.txt", "length"), ("_3DPoints.txt", "point3d"))]
    tables = [as_table(df.withColumns({"kind": F.lit(kind), "opcode": F.col("sample")}), LENGTH_COLUMNS)
              for df, kind in parts if df is not None]
    return reduce(DataFrame.unionByName, tables) if tables else None


def read_periods(spark: SparkSession, folder: str) -> DataFrame | None:
    """Annotated periods of every campaign (``_Period.txt``), times in minutes."""
    df = _read_annotations(spark, folder, "_Period.txt")
    return None if df is None else as_table(df, PERIOD_COLUMNS)


# Alternative names of the campaign and deployment columns in label exports.
LABEL_EXPORT_ALIASES = {
    "campaignid": ("point_media_deployment_campaign_key", "point_media_deployment_campaign_name"),
    "sample": ("point_media_deployment_key", "point_media_deployment_name"),
}


# Columns that resolving labels needs.
LABEL_COLUMNS = {"point_id": "long", "view": "string", "label_uuid": "string", "label_lineage_names": "string",
                 "relief_annotated": "string"}
SEABED_COLUMNS = {"point_id": "long", "campaignid": "string", "sample": "string"} | {
    name: kind for name, kind in LABEL_COLUMNS.items() if name != "point_id"}
LAYER_MARKS = {"habitat": "no", "relief": "yes"}


def read_label_export(spark: SparkSession, path: str, campaignid: str | None = None,
                      layer: str | None = None) -> DataFrame:
    """A seabed label export: snake-cased names, campaign and deployment keys resolved.

    An export holds one layer of annotations, which its file doesn't name:
    ``layer`` (``habitat`` or ``relief``) marks all its points.
    """
    df = clean_names(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    df = rename_first_present(df, LABEL_EXPORT_ALIASES)
    if campaignid is not None:
        df = df.withColumn("campaignid", F.lit(campaignid))
    if layer is not None:
        df = df.withColumn("relief_annotated", F.lit(LAYER_MARKS[layer]))
    return ensure_columns(df, LABEL_COLUMNS)


def read_label_exports(spark: SparkSession, folder: str, layer: str) -> DataFrame | None:
    """Every campaign's seabed labels of one layer (``<campaignid>_habitat.csv``, ``<campaignid>_relief.csv``)."""
    df = read_exports(spark, folder, f"_{layer}.csv", CSV_READ_OPTIONS, {"sample": ("sample", *LABEL_EXPORT_ALIASES["sample"])})
    if df is None:
        return None
    df = ensure_columns(df, {"sample": "string"}).withColumns({"sample": named(F.col("sample")), "relief_annotated": F.lit(LAYER_MARKS[layer])})
    return as_table(df, SEABED_COLUMNS)


# Columns a habitat point table must carry; absent ones are added as NULL.
HABITAT_POINT_COLUMNS = {**{f"level_{i}": "string" for i in range(1, 9)},
                         "family": "string", "genus": "string", "species": "string",
                         "relief_annotated": "string"}


def read_habitat_points(spark: SparkSession, path: str, campaignid: str | None = None) -> DataFrame:
    """A headed table of habitat points: snake-cased names, one ``sample`` column
    (from ``sample``, ``opcode`` or ``period``), and every class level present."""
    df = clean_names(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    df = rename_first_present(df, {"sample": ("sample", "opcode", "op_code", "period")})
    if campaignid is not None:
        df = df.withColumn("campaignid", F.lit(campaignid))
    return ensure_columns(df, HABITAT_POINT_COLUMNS)


def read_label_scheme(spark: SparkSession, path: str) -> DataFrame:
    """The label scheme projected to (uuid, caab_code), code kept as text."""
    df = clean_names(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    df = rename_first_present(df, {"caab_code": ("vocab_registry_caab", "caab_code")})
    return df.select("uuid", "caab_code")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Header CSV with missing values as ``NA``; an empty table still gets its header."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written upload, typing columns with ``schema`` (text ``NA`` is NULL)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def write_per_method(df: DataFrame, folder: str, name: str, kind: str,
                     sample_col: str = "sample") -> dict[str, str]:
    """One upload per survey method, the sample column named as the method's archive expects.

    Campaigns of any other method, if there are some, go to an upload named ``other``.
    """
    written = {}
    for method, column in SAMPLE_COLUMN_BY_METHOD.items():
        part = df.where(method_of("campaignid") == method)
        if sample_col in part.columns and sample_col != column:
            part = part.withColumnRenamed(sample_col, column)
        written[method] = write_csv(part, f"{folder.rstrip('/')}/{name}_{method}_{kind}")
    rest = df.where(F.coalesce(~method_of("campaignid").isin(*SAMPLE_COLUMN_BY_METHOD), F.lit(True)))
    if not rest.isEmpty():
        written["other"] = write_csv(rest, f"{folder.rstrip('/')}/{name}_other_{kind}")
    return written


def write_per_campaign(df: DataFrame, folder: str, kind: str, campaigns: DataFrame | None = None) -> DataFrame:
    """Replace the campaigns' rows in the CSV campaign store ``<folder>/<kind>``; returns all its current rows.

    ``campaigns`` (campaignid) names what this run covers: one of them without
    rows in ``df`` is empty from then on.  Without it, only the campaigns that
    ``df`` has rows for are replaced.  All others stay as they are.
    """
    path = f"{folder.rstrip('/')}/{kind}"
    replace_campaigns(df, path, campaigns, "csv", CSV_WRITE_OPTIONS)
    schema = ", ".join(f"`{name}` {type_name}" for name, type_name in df.dtypes)
    return read_store(df.sparkSession, path, schema, "csv", CSV_READ_OPTIONS)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a typed intermediate as Parquet and return the reloaded table.

    Reading back cuts the lineage, so later checks start from the staged
    files instead of recomputing the table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
