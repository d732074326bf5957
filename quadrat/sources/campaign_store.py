"""Written tables in which whole campaigns are replaced at once.

A store is a folder with two parts.  ``batches`` holds the rows of every
batch written so far, each batch in a folder of its own and never changed
afterwards.  ``current`` holds small rows that say which batch a campaign's
rows are in: a batch becomes visible when its rows there, a single file,
appear.  Until then readers see the campaigns as they were, so a batch that
stops part way changes nothing.  A campaign that a batch names but has no
rows for is empty from then on.

Publish one batch at a time; older batches stay on disk for whoever keeps the
folder to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT_SCHEMA = "campaign string, batch string, version long"


def _folder_name() -> Column:
    """A campaign's folder: NULL and empty ids need names of their own."""
    return F.coalesce(F.concat(F.lit("id-"), F.col("campaignid")), F.lit("none"))


def create_store(spark: SparkSession, path: str) -> str:
    """Make an empty store, or leave an existing one as it is."""
    spark.createDataFrame([], CURRENT_SCHEMA).write.mode("append").parquet(f"{path}/current")
    return path


def write_batch(df: DataFrame, path: str, file_format: str = "parquet",
                options: dict[str, str] | None = None) -> str:
    """Write a batch's rows, one folder per campaign, without showing them to readers yet."""
    batch = uuid.uuid4().hex
    (df.withColumn("campaign", _folder_name()).write.format(file_format).options(**(options or {}))
     .partitionBy("campaign").save(f"{path}/batches/batch={batch}"))
    return batch


def publish_batch(campaigns: DataFrame, path: str, batch: str) -> None:
    """Let the batch hold the rows of ``campaigns`` (campaignid) from now on."""
    spark = campaigns.sparkSession
    log = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/current")
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    # One short row per campaign, in one file, which appears as a whole.
    (campaigns.select(_folder_name().alias("campaign"), F.lit(batch).alias("batch"), F.lit(version).cast("long").alias("version"))
     .distinct().coalesce(1).write.mode("append").parquet(f"{path}/current"))


def replace_campaigns(df: DataFrame, path: str, campaigns: DataFrame | None = None,
                      file_format: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Replace every row of ``campaigns`` (campaignid) in the store by the rows of ``df``.

    Without ``campaigns``, those that ``df`` has rows for are replaced.
    """
    batch = write_batch(df, create_store(df.sparkSession, path), file_format, options)
    publish_batch(df if campaigns is None else campaigns, path, batch)
    return path


def read_store(spark: SparkSession, path: str, schema: str, file_format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """The current rows of every campaign, with the columns of ``schema``."""
    current = (spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/current")
               .groupBy("campaign").agg(F.max_by("batch", "version").alias("batch")))
    rows = (spark.read.format(file_format).options(**(options or {}))
            .schema(f"{schema}, batch string, campaign string").load(f"{path}/batches"))
    # Both keys are folder names, so only the folders that are current are read.
    return rows.join(current, ["batch", "campaign"], "left_semi").drop("batch", "campaign")
