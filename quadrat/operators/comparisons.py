"""Comparisons of counts between zones, recording times and success flags."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.columns import FLAG_YES, SAMPLE_KEY, TAXON
from quadrat.operators.abundance import STAGE_KEY, frame_totals, successful_samples
from quadrat.session import checkpoint_root

# Zone names by the letters of their spellings.
ZONES = {"fished": "Fished", "notake": "No-take"}
STANDARD_MINUTES = 60


def zone_of(status: str | Column) -> Column:
    """The zone that a status names, whatever its case, spaces and hyphens; NULL if none."""
    letters = F.lower(F.regexp_replace(status, "[^A-Za-z]", ""))
    return F.coalesce(*[F.when(letters == spelling, F.lit(zone)) for spelling, zone in ZONES.items()])


def sample_zones(samples: DataFrame, flag: str = "successful_count") -> DataFrame:
    """The one zone of each successful deployment; NULL if its rows name both or none."""
    rows = samples.where((F.col(flag) == FLAG_YES) & F.col("sample").isNotNull())
    named = rows.groupBy(*SAMPLE_KEY).agg(F.min(zone_of("status")).alias("low"), F.max(zone_of("status")).alias("high"))
    return named.select(*SAMPLE_KEY, F.when(F.col("low") == F.col("high"), F.col("low")).alias("status"))


def status_abundance(positive: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean MaxN per campaign, zone and taxon over the zone's deployments, zeros included.

    ``positive`` holds the non-zero counts and ``zones`` one row per
    deployment (:func:`sample_zones`); those without one clear zone are left
    out.  Zeros only enter as the number of deployments.
    """
    zones = zones.where("status IS NOT NULL")
    n_samples = zones.groupBy("campaignid", "status").agg(F.count(F.lit(1)).alias("n_samples"))
    taxa = positive.select("campaignid", *TAXON).distinct()
    seen = (positive.join(zones, list(SAMPLE_KEY)).groupBy("campaignid", "status", *TAXON)
            .agg(F.count(F.lit(1)).alias("n_present"), F.sum("count").alias("total")))
    return (n_samples.join(taxa, "campaignid").join(seen, ["campaignid", "status", *TAXON], "left")
            .select("campaignid", "status", *TAXON, "n_samples", F.coalesce("n_present", F.lit(0)).alias("n_present"),
                    (F.coalesce("total", F.lit(0.0)) / F.col("n_samples")).alias("mean_count")))


def maxn_by_soak_time(points: DataFrame, samples: DataFrame, minutes: int = STANDARD_MINUTES) -> DataFrame:
    """How much of each campaign's MaxN is reached by each minute of video.

    A deployment, taxon and stage adds to the minute in which its largest
    frame total so far rises, by how much it rises; sums over the minutes up
    to each one give the figures.  Frames without a time count in the full
    result alone.
    """
    time = F.col("periodtime")
    minute = F.when(time.isNotNull() & ~F.isnan(time), F.greatest(F.lit(1), F.ceil(time)))
    late = minutes + 1
    frames = (frame_totals(points).where("total > 0").join(successful_samples(samples), list(SAMPLE_KEY), "left_semi")
              .groupBy(*STAGE_KEY, F.least(F.coalesce(minute, F.lit(late)), F.lit(late)).cast("int").alias("minute"))
              .agg(F.max("total").alias("maxn")))
    before = Window.partitionBy(*STAGE_KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    rises = frames.withColumn("before", F.max("maxn").over(before)).select(
        "campaignid", "minute", F.col("before").isNull().cast("long").alias("first"),
        F.greatest(F.lit(0.0), F.col("maxn") - F.coalesce("before", F.lit(0.0))).alias("rise"))
    every = (rises.select("campaignid").distinct()
             .select("campaignid", F.explode(F.sequence(F.lit(1), F.lit(late))).alias("minute"), F.lit(0).cast("long").alias("first"), F.lit(0.0).alias("rise")))
    # One row per campaign and minute from here on.
    summed = rises.unionByName(every).groupBy("campaignid", "minute").agg(F.sum("first").alias("first"), F.sum("rise").alias("rise"))
    campaign = Window.partitionBy("campaignid")
    so_far = campaign.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return (summed.select("campaignid", "minute", F.sum("first").over(so_far).alias("n_reached"), F.sum("rise").over(so_far).alias("maxn_sum"),
                          F.sum("rise").over(campaign).alias("full"))
            .where(F.col("minute") <= minutes)
            .select("campaignid", "minute", "n_reached", "maxn_sum", (F.col("maxn_sum") / F.col("full")).alias("maxn_share")))


def upload_by_success_flag(upload: DataFrame, samples: DataFrame) -> DataFrame:
    """What the count upload would hold if each spelling of the success flag, alone, were accepted.

    ``upload`` is the count upload of all deployments, whatever their flag.
    """
    per_sample = upload.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("count").alias("total_count"))
    return (samples.select(*SAMPLE_KEY, "successful_count").distinct().join(per_sample, list(SAMPLE_KEY), "left")
            .groupBy("campaignid", "successful_count")
            .agg(F.count("sample").alias("n_samples"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
                 F.coalesce(F.sum("total_count"), F.lit(0.0)).alias("total_count")))


def abundance_change(counts: DataFrame, deployments: DataFrame) -> DataFrame:
    """Each taxon's mean count against that of the campaign before, at the same place by the same method.

    ``counts`` holds counts per deployment and taxon, several rows of which may
    name one (the largest stands), and ``deployments`` every successful
    deployment.  Campaign ids are ``<date>_<place>_<method>``: those that are
    equal after the date form a series, in which each follows the one before.
    """
    n_samples = deployments.groupBy("campaignid").agg(F.count("*").alias("n_samples")).where(F.col("campaignid").contains("_"))
    # One row per campaign.
    series = Window.partitionBy(F.expr("substring(campaignid, instr(campaignid, '_') + 1)")).orderBy("campaignid")
    pairs = n_samples.select("campaignid", "n_samples", F.lag("campaignid").over(series).alias("previous_campaignid"),
                             F.lag("n_samples").over(series).alias("previous_n_samples")).where("previous_campaignid IS NOT NULL")
    largest = counts.join(deployments, list(SAMPLE_KEY), "left_semi").groupBy(*SAMPLE_KEY, *TAXON).agg(F.max("count").alias("count"))
    totals = largest.groupBy("campaignid", *TAXON).agg(F.sum("count").alias("total"))
    # A campaign's totals count once as its own and once as its successor's previous ones.
    now = totals.select("campaignid", *TAXON, "total", F.lit(0.0).alias("previous"))
    before = totals.withColumnRenamed("campaignid", "previous_campaignid").join(pairs.select("campaignid", "previous_campaignid"), "previous_campaignid")
    both = now.unionByName(before.select("campaignid", *TAXON, F.lit(0.0).alias("total"), F.col("total").alias("previous")))
    means = both.groupBy("campaignid", *TAXON).agg(F.sum("total").alias("total"), F.sum("previous").alias("previous")).join(pairs, "campaignid")
    mean, previous = F.col("total") / F.col("n_samples"), F.col("previous") / F.col("previous_n_samples")
    return means.select("campaignid", "previous_campaignid", *TAXON, "n_samples", "previous_n_samples", mean.alias("mean_count"),
                        previous.alias("previous_mean_count"), (mean - previous).alias("change"))


def length_by_zone(fish: DataFrame, zones: DataFrame) -> DataFrame:
    """Median lengths of each taxon in fished and no-take zones, and the largest gap between the zones' length distributions.

    ``fish`` holds one row per measured fish.  Fish of equal length are counted
    first, so the running shares pass over lengths, not fish.
    """
    sizes = (fish.where(F.abs("length_mm") < float("inf")).join(zones.where("status IS NOT NULL"), list(SAMPLE_KEY))
             .groupBy("campaignid", *TAXON, "length_mm")
             .agg(*[F.count_if(F.col("status") == zone).alias(name) for name, zone in ZONES.items()]))
    taxon = Window.partitionBy("campaignid", *TAXON)
    up_to = taxon.orderBy("length_mm").rowsBetween(Window.unboundedPreceding, 0)
    shares = sizes.select("campaignid", *TAXON, "length_mm", *[F.sum(name).over(taxon).alias(f"n_{name}") for name in ZONES],
                          *[F.sum(name).over(up_to).alias(f"upto_{name}") for name in ZONES]).where("n_fished > 0 AND n_notake > 0")
    median = {name: F.min(F.when(2 * F.col(f"upto_{name}") >= F.col(f"n_{name}"), F.col("length_mm"))) for name in ZONES}
    gap = F.abs(F.col("upto_fished") / F.col("n_fished") - F.col("upto_notake") / F.col("n_notake"))
    return shares.groupBy("campaignid", *TAXON).agg(
        F.max("n_fished").alias("n_fished"), F.max("n_notake").alias("n_no_take"), median["fished"].alias("median_fished_mm"),
        median["notake"].alias("median_no_take_mm"), F.max(gap).alias("largest_gap"))


def log_factorial(n: Column) -> Column:
    """The natural logarithm of n!, for whole n from 0."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + (1 - (1 - 2 / (7 * x * x)) / (30 * x * x)) / (12 * x)
    return F.when(n > 20, series).otherwise(F.ln(F.factorial(F.least(n, F.lit(20)).cast("int"))))


def taxa_by_effort(positive: DataFrame, deployments: DataFrame, pairs_per_task: int = 5_000_000) -> DataFrame:
    """How many taxa a campaign would find on average with each smaller number of its deployments.

    A taxon seen in k of N deployments is missed by n of them with the chance
    of drawing all n from the N - k others, (N - k)! (N - n)! / (N! (N - k - n)!),
    so no choice of deployments is drawn.  Taxa with equal k share that chance.
    Each n meets the few k of its campaign in one place, where their taxa are
    added up at once.
    """
    n_all = deployments.groupBy("campaignid").agg(F.count("*").alias("n_all"))
    seen = (positive.groupBy("campaignid", *TAXON).agg(F.count("*").alias("k")).groupBy("campaignid", "k").agg(F.count("*").alias("taxa"))
            .groupBy("campaignid").agg(F.collect_list(F.struct("k", "taxa")).alias("seen")))
    # One row per campaign.
    checkpoint_root(positive.sparkSession)
    campaigns = n_all.join(seen, "campaignid", "left").checkpoint()
    pairs = campaigns.agg(F.sum(F.col("n_all") * F.greatest(F.size("seen"), F.lit(1)))).first()[0] or 0
    steps = campaigns.select("campaignid", "n_all", F.explode(F.sequence(F.lit(1).cast("long"), "n_all")).alias("n_samples"))
    steps = (steps.repartition(pairs // pairs_per_task + 1, "campaignid", "n_samples")
             .withColumn("drawn", log_factorial(F.col("n_all") - F.col("n_samples")) - log_factorial(F.col("n_all")))
             .join(F.broadcast(campaigns.select("campaignid", "seen")), "campaignid")
             .select("campaignid", "n_samples", "n_all", "drawn", F.explode_outer("seen").alias("s")))
    others = F.col("n_all") - F.col("s.k")
    left = others - F.col("n_samples")
    missed = F.when(left >= 0, F.exp(log_factorial(others) + F.col("drawn") - log_factorial(left))).otherwise(0.0)
    return (steps.select("campaignid", "n_samples", (F.col("s.taxa") * (1 - missed)).alias("found"))
            .groupBy("campaignid", "n_samples").agg(F.coalesce(F.sum("found"), F.lit(0.0)).alias("expected_taxa")))
