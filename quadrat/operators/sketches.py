"""Approximate summaries built on Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are partial aggregates: each task builds a
small sketch and sketches are merged after the shuffle, so a taxon holding a
large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, TAXON, finite

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_samples_per_taxon(points: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (campaignid, sample) pairs per taxon as stored."""
    return (points.groupBy(*TAXON)
            .agg(F.approx_count_distinct(F.struct(*SAMPLE_KEY), rsd).cast("double").alias("n_samples")))


def approx_length_quantiles(lengths: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of length per taxon."""
    q = F.percentile_approx("length_mm", [0.5, 0.9], accuracy)
    return (lengths.where((F.col("kind") == "length") & finite("length_mm").isNotNull())
            .groupBy(*TAXON)
            .agg(F.count(F.lit(1)).alias("n_lengths"), q.alias("q"))
            .select(*TAXON, "n_lengths", F.col("q")[0].alias("p50_length_mm"),
                    F.col("q")[1].alias("p90_length_mm")))
