"""Data-quality checks.  Each returns the offending rows as a DataFrame.

No check raises or stops a job: callers count or write the findings, and an
empty result means the check passed.  Membership tests are anti or semi
joins on the deployment key; thresholds are strict, and NaN or NULL operands
never trigger a finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import (FLAG_YES, SAMPLE_KEY, TAXON, finite, method_of,
                                       paste, strict_sum)
from quadrat.operators.taxonomy import CORRECTED, apply_synonyms, length_bounds, unique_synonyms

FLAGS = ("successful_count", "successful_length")

# Quality limits of a stereo measurement.
RMS_LIMIT_MM = 20.0
PRECISION_LIMIT_PERCENT = 10.0
RANGE_LIMIT_MM = 8000.0

# Standard period length in minutes for each survey method.
PERIOD_MINUTES = {"stereo-BRUVs": 60.0, "BOSS": 3.0}

# Count spellings that mean "no usable number" in frame annotations.
NO_NUMBER_TEXT = ("NA", "0", "", " ")


# --- deployment sheet ----------------------------------------------------------

def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Deployments (campaignid, sample) entered more than once; NULL sample is one group."""
    return (samples.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def duplicate_coordinates(samples: DataFrame) -> DataFrame:
    """Sheet rows whose exact position occurs in more than one row.

    Positions are counted by a grouped aggregate and joined back, so a very
    common position is split by adaptive skew handling rather than held in
    one window partition.
    """
    pos = ["latitude_dd", "longitude_dd"]
    located = samples.where(F.col("latitude_dd").isNotNull() & F.col("longitude_dd").isNotNull())
    shared = (located.groupBy(*pos).agg(F.count(F.lit(1)).alias("n_at_position"))
              .where(F.col("n_at_position") > 1))
    return located.join(shared, pos).select(*SAMPLE_KEY, *pos, "n_at_position")


def malformed_sample_ids(samples: DataFrame) -> DataFrame:
    """Sheet rows whose sample id is NULL, empty, or padded with white space."""
    s = F.col("sample")
    reason = (F.when(s.isNull(), F.lit("null"))
              .when(s == "", F.lit("empty"))
              .when(s.rlike(r"^\s|\s$"), F.lit("padded")))
    return (samples.select("campaignid", "sample", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _sheet_flags(samples: DataFrame) -> DataFrame:
    return (samples.where(F.col("sample").isNotNull())
            .select(*SAMPLE_KEY, *FLAGS).distinct())


def samples_without(samples: DataFrame, observed_keys: DataFrame) -> DataFrame:
    """Sheet deployments (with their flags) that have no row in ``observed_keys``."""
    return _sheet_flags(samples).join(observed_keys.select(*SAMPLE_KEY).distinct(),
                                      list(SAMPLE_KEY), "left_anti")


def length_keys(lengths: DataFrame) -> DataFrame:
    return lengths.select("campaignid", F.coalesce("opcode", "sample").alias("sample"))


def samples_without_counts(samples: DataFrame, points: DataFrame) -> DataFrame:
    return samples_without(samples, points)


def samples_without_lengths(samples: DataFrame, lengths: DataFrame) -> DataFrame:
    return samples_without(samples, length_keys(lengths))


def samples_without_period(samples: DataFrame, periods: DataFrame) -> DataFrame:
    return samples_without(samples, periods)


def orphan_observations(samples: DataFrame, points: DataFrame, lengths: DataFrame,
                        periods: DataFrame) -> DataFrame:
    """Observation keys absent from the sheet, per source, with their row counts.

    Each source is reduced to one row per key before the anti join, so the
    join sees keys, not rows.
    """
    sheet = samples.select(*SAMPLE_KEY).where(F.col("sample").isNotNull()).distinct()
    sources = [("points", points.select(*SAMPLE_KEY)), ("lengths", length_keys(lengths)),
               ("periods", periods.select(*SAMPLE_KEY))]
    out = None
    for name, keys in sources:
        counted = (keys.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
                   .join(sheet, list(SAMPLE_KEY), "left_anti")
                   .select(F.lit(name).alias("source"), *SAMPLE_KEY, "n_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


# --- periods and annotations ----------------------------------------------------

def periods_without_end(periods: DataFrame) -> DataFrame:
    return (periods.where(F.col("has_end") == 0)
            .select(*SAMPLE_KEY, "period_index", "period", "time_start", "time_end"))


def wrong_period_length(periods: DataFrame, minutes: dict[str, float] | None = None) -> DataFrame:
    """Periods whose duration, rounded half to even, is not the method's standard length."""
    minutes = minutes or PERIOD_MINUTES
    expected = F.lit(None).cast("double")
    method = method_of("campaignid")
    for name, value in minutes.items():
        expected = F.when(method == name, F.lit(value)).otherwise(expected)
    dur = F.bround(F.col("time_end") - F.col("time_start"), 0)
    return (periods.select(*SAMPLE_KEY, "period", "time_start", "time_end", "has_end").distinct()
            .withColumn("period_minutes", dur)
            .where(F.col("period_minutes").isNull() | (F.col("period_minutes") != expected)))


def _missing_period(c: str = "period"):
    return F.col(c).isNull() | F.col(c).isin("NA", "")


def observations_outside_period(points: DataFrame, lengths: DataFrame) -> DataFrame:
    """Annotations and measurements whose period label is NULL, ``NA`` or empty."""
    p = points.where(_missing_period()).select(
        F.lit("points").alias("source"), *SAMPLE_KEY, *TAXON, "number", "frame")
    lg = lengths.where(_missing_period()).select(
        F.lit("lengths").alias("source"), "campaignid",
        F.coalesce("opcode", "sample").alias("sample"), *TAXON,
        F.col("number").cast("string").alias("number"), F.col("frame_left").alias("frame"))
    return p.unionByName(lg)


def points_without_number(points: DataFrame) -> DataFrame:
    """Frame annotations whose count is NULL or exactly ``NA``, ``0``, empty or a space."""
    return points.where(F.col("number").isNull() | F.col("number").isin(*NO_NUMBER_TEXT))


def lengths_without_number(lengths: DataFrame) -> DataFrame:
    return (lengths.where(F.col("number").isNull() | (F.col("number") == 0))
            .select("campaignid", "opcode", "sample", "kind", *TAXON, "number", "length_mm"))


# --- counts against lengths -------------------------------------------------------

def count_length_reconciliation(count_up: DataFrame, length_up: DataFrame,
                                samples: DataFrame) -> DataFrame:
    """Deployment-taxon-stage totals of counts against measured fish, both excesses,
    for length-successful deployments."""
    keys = [*SAMPLE_KEY, *TAXON, "stage"]
    c = count_up.groupBy(*keys).agg(F.sum("count").alias("maxn_total"))
    lg = (length_up.withColumnRenamed("opcode", "sample").groupBy(*keys)
          .agg(strict_sum("count").alias("n_lengths"), F.sum("count").alias("length_count_total")))
    # Each side has one row per key; stacked and grouped, rows already dealt by deployment stay where they are.
    both = (c.unionByName(lg, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.max(total).alias(total) for total in ("maxn_total", "n_lengths", "length_count_total")]))
    zero_l = F.lit(0).cast("long")
    out = both.select(
        *keys, F.coalesce("maxn_total", F.lit(0.0)).alias("maxn_total"),
        F.coalesce("n_lengths", zero_l).alias("n_lengths"),
        F.coalesce("length_count_total", zero_l).alias("length_count_total"))
    out = out.withColumns({
        "excess_lengths": F.col("n_lengths") - F.col("maxn_total"),
        "excess_count": F.col("length_count_total") - F.col("maxn_total")})
    ok = (samples.where(F.col("successful_length") == FLAG_YES).select(*SAMPLE_KEY).distinct())
    return (out.where((F.col("excess_lengths") != 0) | (F.col("excess_count") != 0))
            .join(ok, list(SAMPLE_KEY), "left_semi"))


def lengths_without_count(length_up: DataFrame, count_up: DataFrame) -> DataFrame:
    """Taxa measured in a deployment but absent from its counts (NULL equal to NULL)."""
    keys = [*SAMPLE_KEY, *TAXON]
    measured = length_up.select("campaignid", F.col("opcode").alias("sample"), *TAXON, F.lit(False).alias("counted"))
    counted = count_up.select(*keys, F.lit(True).alias("counted"))
    return (measured.unionByName(counted).groupBy(*keys).agg(F.max("counted").alias("counted"))
            .where(~F.col("counted")).select(*keys))


# --- taxonomy ---------------------------------------------------------------------

def synonyms_used(counts: DataFrame, lengths: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Superseded names present in the zero-filled tables, with their replacements.

    Only the taxa of each table matter, so any table with the same taxon set
    serves: the non-zero counts, and the kept length rows (whose taxa include
    those measured only with a zero count).
    """
    taxa = (counts.select(F.lit("count").alias("source"), *TAXON)
            .unionByName(lengths.select(F.lit("length").alias("source"), *TAXON))
            .distinct())
    syn = unique_synonyms(synonyms).where(F.col("genus_correct").isNotNull())
    return (taxa.join(syn, list(TAXON))
            .select("source", paste(*TAXON).alias("old_name"), paste(*CORRECTED).alias("new_name"))
            .distinct())


def positive_observations(counts: DataFrame, fish: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(source, deployment, taxon) seen with positive abundance, names corrected.

    ``counts`` has a ``count`` and ``fish`` a ``number`` per row: the zero-filled
    tables, or just their non-zero rows, which give the same result.
    """
    rows = (counts.where(F.col("count") > 0)
            .select(F.lit("count").alias("source"), *SAMPLE_KEY, *TAXON)
            .unionByName(fish.where(F.col("number") > 0)
                         .select(F.lit("length").alias("source"), *SAMPLE_KEY, *TAXON)))
    return apply_synonyms(rows.distinct(), synonyms).distinct().select("source", *SAMPLE_KEY, *TAXON)


def taxa_not_in_list(counts: DataFrame, fish: DataFrame, synonyms: DataFrame,
                     traits: DataFrame) -> DataFrame:
    """Taxa seen with positive abundance that the life-history list does not contain."""
    seen = positive_observations(counts, fish, synonyms)
    return (seen.join(traits.select(*TAXON).distinct(), list(TAXON), "left_anti")
            .select("source", *SAMPLE_KEY, *TAXON))


def out_of_region_taxa(counts: DataFrame, fish: DataFrame, synonyms: DataFrame,
                       traits: DataFrame, sample_regions: DataFrame, recorded: DataFrame) -> DataFrame:
    """Listed taxa seen in a region where the life-history list never recorded them.

    ``sample_regions`` maps (campaignid, sample) to marine_region; ``recorded``
    holds (taxon, marine_region) pairs of the life-history list.
    """
    seen = (positive_observations(counts, fish, synonyms)
            .join(traits.select(*TAXON).distinct(), list(TAXON), "left_semi"))
    located = seen.join(sample_regions.select(*SAMPLE_KEY, "marine_region").distinct(),
                        list(SAMPLE_KEY))
    return (located.join(recorded.select(*TAXON, "marine_region").distinct(),
                         [*TAXON, "marine_region"], "left_anti")
            .select("source", *SAMPLE_KEY, *TAXON, "marine_region").distinct())


# --- measurement quality ------------------------------------------------------------

def length_outliers(fish: DataFrame, synonyms: DataFrame, traits: DataFrame) -> DataFrame:
    """Fish strictly shorter or longer than the taxon's plausible range."""
    fish = apply_synonyms(fish, synonyms).where(finite("length_mm").isNotNull())
    joined = fish.join(length_bounds(traits).drop("caab_code"), list(TAXON))
    small = F.col("length_mm") < F.col("min_length_mm")
    big = F.col("length_mm") > F.col("max_length_mm")
    return (joined.where(small | big)
            .select(*SAMPLE_KEY, *TAXON, "length_mm", "min_length_mm", "max_length_mm",
                    "length_max_mm",
                    F.when(small, F.lit("too small")).otherwise(F.lit("too big")).alias("reason"),
                    F.when(small, F.col("min_length_mm") - F.col("length_mm"))
                    .otherwise(F.col("length_mm") - F.col("max_length_mm")).alias("difference"),
                    (F.col("length_mm") / F.col("length_max_mm") * 100).alias("percent_of_fb_max")))


def over_rms(fish: DataFrame, limit: float = RMS_LIMIT_MM) -> DataFrame:
    return (fish.where(finite("rms_mm") > limit)
            .select(*SAMPLE_KEY, *TAXON, "length_mm", "rms_mm"))


def precision_percent():
    return F.try_divide(finite("precision_mm"), finite("length_mm")) * 100


def over_precision(fish: DataFrame, limit: float = PRECISION_LIMIT_PERCENT) -> DataFrame:
    """Precision worse than ``limit`` percent of the length, or any precision on a zero length."""
    pct = precision_percent()
    zero_len = (finite("length_mm") == 0) & (finite("precision_mm") > 0)
    return (fish.select(*SAMPLE_KEY, *TAXON, "length_mm", "precision_mm",
                        F.when(~zero_len, pct).alias("precision_percent"), zero_len.alias("_zero"))
            .where((F.col("precision_percent") > limit) | F.col("_zero"))
            .drop("_zero"))


def over_range(fish: DataFrame, limit: float = RANGE_LIMIT_MM) -> DataFrame:
    return (fish.where(finite("range_mm") > limit)
            .select(*SAMPLE_KEY, *TAXON, "length_mm", "range_mm"))


def missing_codes(count_up: DataFrame, length_up: DataFrame) -> DataFrame:
    """Upload rows without a taxon code: how many, which species, how many deployment-taxa."""
    def one(df: DataFrame, source: str, sample_col: str) -> DataFrame:
        nocode = (df.where(F.col("caab_code").isNull()).groupBy("campaignid", sample_col, *TAXON)
                  .agg(F.count(F.lit(1)).alias("n")))
        return nocode.agg(
            F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_rows"),
            F.array_join(F.array_sort(F.collect_set("species")), ", ").alias("species_list"),
            F.count(F.lit(1)).alias("n_sample_taxa"),
        ).select(F.lit(source).alias("source"), "n_rows", "species_list", "n_sample_taxa")
    return one(count_up, "count", "sample").unionByName(one(length_up, "length", "opcode"))


def lookup_key_conflicts(traits: DataFrame, synonyms: DataFrame, label_scheme: DataFrame) -> DataFrame:
    """Lookup keys that occur in more than one row and would multiply joined rows."""
    def dup(df: DataFrame, name: str, key) -> DataFrame:
        return (df.select(key.alias("key_value")).where(F.col("key_value").isNotNull())
                .groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(name).alias("lookup"), "key_value", "n_rows"))
    return (dup(traits, "taxa_traits", F.concat_ws(" ", *TAXON))
            .unionByName(dup(synonyms, "taxon_synonyms", F.concat_ws(" ", *TAXON)))
            .unionByName(dup(label_scheme, "label_scheme", F.col("caab_code"))))


def metadata_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Samples present in only one of two versions of a deployment sheet."""
    o = old.where(F.col("sample").isNotNull()).select("sample").distinct().withColumn("_o", F.lit(True))
    n = new.where(F.col("sample").isNotNull()).select("sample").distinct().withColumn("_n", F.lit(True))
    both = o.join(n, ["sample"], "full")
    return (both.where(F.col("_o").isNull() | F.col("_n").isNull())
            .select("sample", F.when(F.col("_o").isNull(), F.lit("new")).otherwise(F.lit("old"))
                    .alias("only_in")))
