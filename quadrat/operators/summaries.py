"""Campaign-level summaries: effort, coverage of the uploads, totals and value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import (FLAG_YES, SAMPLE_KEY, TAXON, depth_bin, pool_species,
                                       with_clean_taxa)
from quadrat.operators.taxonomy import split_unknown_family, with_scientific

# Sheet columns whose spellings are worth eyeballing.
AUDIT_COLUMNS = ("campaignid", "location", "site", "status", "observer_count", "observer_length",
                 "successful_count", "successful_length", "successful_habitat_forward",
                 "successful_habitat_backward")


def campaign_effort(samples: DataFrame) -> DataFrame:
    """Deployments per campaign (all, count-successful, length-successful) and a total row."""
    return (samples.rollup("campaignid")
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 F.count_if(F.col("successful_count") == FLAG_YES).alias("n_count_successful"),
                 F.count_if(F.col("successful_length") == FLAG_YES).alias("n_length_successful"))
            .select("campaignid", "n_samples",
                    F.coalesce("n_count_successful", F.lit(0).cast("long")).alias("n_count_successful"),
                    F.coalesce("n_length_successful", F.lit(0).cast("long")).alias("n_length_successful")))


def samples_with_data(samples: DataFrame, count_up: DataFrame, length_up: DataFrame) -> DataFrame:
    """Distinct deployments per campaign on the sheet, in the count and in the length upload."""
    keys = (samples.where(F.col("sample").isNotNull())
            .select(*SAMPLE_KEY, F.lit("sheet").alias("src"))
            .unionByName(count_up.select(*SAMPLE_KEY, F.lit("count").alias("src")))
            .unionByName(length_up.select("campaignid", F.col("opcode").alias("sample"),
                                          F.lit("length").alias("src")))
            .where(F.col("sample").isNotNull())
            .distinct())
    per = (keys.groupBy("campaignid")
           .agg(F.count_if(F.col("src") == "sheet").alias("n_sheet_samples"),
                F.count_if(F.col("src") == "count").alias("n_count_samples"),
                F.count_if(F.col("src") == "length").alias("n_length_samples")))
    campaigns = (samples.select("campaignid").unionByName(count_up.select("campaignid"))
                 .unionByName(length_up.select("campaignid")).distinct())
    zero = F.lit(0).cast("long")
    per = campaigns.join(per, ["campaignid"], "left").select(
        "campaignid", *[F.coalesce(c, zero).alias(c)
                        for c in ("n_sheet_samples", "n_count_samples", "n_length_samples")])
    total = per.agg(*[F.coalesce(F.sum(c), zero).alias(c)
                      for c in ("n_sheet_samples", "n_count_samples", "n_length_samples")])
    return per.unionByName(total.select(F.lit(None).cast("string").alias("campaignid"), *total.columns))


def total_fish(count_up: DataFrame, length_up: DataFrame) -> DataFrame:
    """Individuals counted and measured per campaign."""
    rows = (count_up.select("campaignid", F.col("count").alias("counted"),
                            F.lit(None).cast("long").alias("measured"),
                            F.lit(0).cast("long").alias("no_number"))
            .unionByName(length_up.select("campaignid", F.lit(None).cast("double").alias("counted"),
                                          F.col("count").cast("long").alias("measured"),
                                          F.col("count").isNull().cast("long").alias("no_number"))))
    return (rows.groupBy("campaignid")
            .agg(F.coalesce(F.sum("counted"), F.lit(0.0)).alias("total_counted"),
                 F.coalesce(F.sum("measured"), F.lit(0).cast("long")).alias("total_measured"),
                 F.sum("no_number").alias("rows_without_number")))


def column_domains(samples: DataFrame, columns=AUDIT_COLUMNS) -> DataFrame:
    """Distinct values and their row counts for each audited sheet column (NULL a value)."""
    long = samples.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def taxon_dictionary(points: DataFrame, traits: DataFrame) -> DataFrame:
    """Distinct cleaned taxa of the frame annotations with spread over deployments."""
    cleaned = with_clean_taxa(points.withColumn("species", pool_species("species")))
    kept, _ = split_unknown_family(cleaned)
    per = (kept.groupBy(*TAXON)
           .agg(F.count_distinct("campaignid", "sample").alias("n_samples")))
    listed = traits.select(*TAXON).distinct().withColumn("listed", F.lit(True))
    out = per.join(listed, list(TAXON), "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False)))
    return with_scientific(out).select(*TAXON, "scientific", "n_samples", "listed")


def survey_centre(samples: DataFrame) -> DataFrame:
    """Mean position and row count per campaign."""
    return (samples.groupBy("campaignid")
            .agg(F.avg("longitude_dd").alias("mean_longitude"),
                 F.avg("latitude_dd").alias("mean_latitude"),
                 F.count(F.lit(1)).alias("n_rows")))


def depth_histogram(samples: DataFrame, width: float = 5.0) -> DataFrame:
    """Sheet rows per depth bin centred on multiples of ``width``."""
    return (samples.where(F.col("depth_m").isNotNull())
            .groupBy(depth_bin("depth_m", width).alias("depth_bin"))
            .agg(F.count(F.lit(1)).alias("n_samples")))
