"""Zero-filled abundance and length tables, and the summaries built on them.

Zero-filling crosses every successful deployment of a campaign with every
taxon seen in that campaign.  Deployments are dealt to as many tasks as the
product's size asks for, so that one very large campaign doesn't land in one,
and only the missing pairs are made: what was seen is already there.
The dense tables stay long (one row per deployment and taxon); a wide matrix
is produced only as a map column.

Most consumers never need the zeros: the non-zero counts
(:func:`positive_counts`), the measured fish (:func:`measured_fish`) and the
per-taxon fish sums (:func:`length_sums`) give the same summaries and checks
with work that grows with the observations, so only the queries that return
a zero-filled table build one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, TAXON, pool_species, with_clean_taxa
from quadrat.operators.abundance import maxn_by_stage, successful_samples, taxon_totals
from quadrat.operators.taxonomy import split_unknown_family, with_scientific
from quadrat.session import checkpoint_dealt, checkpoint_root

# Dense rows each zero-filling task should produce.
DEFAULT_ROWS_PER_TASK = 500_000
MEASURES = ("length_mm", "range_mm", "rms_mm", "precision_mm")


def densify(samples: DataFrame, taxa: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every row of ``samples`` crossed with every taxon of the same campaign.

    ``samples`` has (campaignid, sample) and any other columns; ``taxa`` has
    campaignid and the taxon ranks.  Each campaign gets
    ``ceil(samples x taxa / rows_per_task)`` salts from a small per-campaign
    aggregate; a deployment takes the salt of a hash of its id, and the
    campaign's taxon list is repeated once per salt.  Both sides are dealt to
    an explicit number of partitions taken from the size of the product:
    adaptive execution merges small inputs, but not partitions asked for by
    number, so the rows spread although the inputs are small.
    """
    n_samples = samples.groupBy("campaignid").agg(F.count(F.lit(1)).alias("_ns"))
    n_taxa = taxa.groupBy("campaignid").agg(F.count(F.lit(1)).alias("_nt"))
    size = F.col("_ns") * F.col("_nt")
    salts = (n_samples.join(n_taxa, "campaignid")
             .select("campaignid", size.alias("_size"),
                     F.greatest(F.lit(1).cast("long"), F.ceil(size / F.lit(rows_per_task)).cast("long")).alias("_salts")))
    total = salts.agg(F.sum("_size")).first()[0] or 0
    tasks = 2 * total // rows_per_task + 1
    salts = salts.drop("_size")
    salted = (samples.join(salts, "campaignid")
              .withColumn("_salt", F.pmod(F.xxhash64("sample"), F.col("_salts")))
              .drop("_salts").repartition(tasks, "campaignid", "_salt"))
    replicated = (taxa.join(salts, "campaignid")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)))
                  .drop("_salts").repartition(tasks, "campaignid", "_salt"))
    return salted.join(replicated, ["campaignid", "_salt"]).drop("_salt")


def absent_taxa(samples: DataFrame, known: DataFrame, taxa: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The pairs of ``samples`` x campaign ``taxa`` that ``known`` has no row for.

    Each campaign's taxa are numbered.  A deployment carries the numbers of its
    own taxa, takes them from its campaign's and looks up the names of the rest
    by position, so no dense row is shuffled, joined or searched for.
    Deployments are dealt to as many tasks as the product's size asks for.
    """
    names = taxa.groupBy("campaignid").agg(F.sort_array(F.collect_list(F.struct(*TAXON))).alias("_names"))
    numbered = names.select("campaignid", F.posexplode("_names").alias("_number", "_name")).select("campaignid", "_number", "_name.*")
    own = known.select(*SAMPLE_KEY, *TAXON).join(F.broadcast(numbered), ["campaignid", *TAXON]).groupBy(*SAMPLE_KEY).agg(F.collect_list("_number").alias("_own"))
    size = samples.groupBy("campaignid").count().join(names, "campaignid").agg(F.sum(F.col("count") * F.size("_names"))).first()[0] or 0
    rows = samples.select(*SAMPLE_KEY).join(own, list(SAMPLE_KEY), "left").repartition(2 * size // rows_per_task + 1, *SAMPLE_KEY).join(F.broadcast(names), "campaignid")
    every, none = F.sequence(F.lit(0), F.size("_names") - 1), F.array().cast("array<int>")
    rest = F.array_except(every, F.coalesce("_own", none))
    return (rows.select(*SAMPLE_KEY, F.explode(F.transform(rest, lambda n: F.get("_names", n))).alias("_name"))
            .select(*SAMPLE_KEY, "_name.*"))


def complete_count_from(abundance: DataFrame, ok_samples: DataFrame,
                        rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Zero-fill per-sample taxon totals over the successful deployments.

    The totals feed both the campaign taxon lists and the filled values, so
    they should start from written rows.
    """
    known = abundance.where(F.col("family") != "Unknown").select(*SAMPLE_KEY, *TAXON, "total_maxn")
    taxa = known.select("campaignid", *TAXON).distinct()
    seen = known.join(ok_samples, list(SAMPLE_KEY), "left_semi").withColumnRenamed("total_maxn", "count")
    filled = seen.unionByName(absent_taxa(ok_samples, known, taxa, rows_per_task).withColumn("count", F.lit(0.0)))
    return with_scientific(filled).select(*SAMPLE_KEY, *TAXON, "scientific", "count")


def complete_count(points: DataFrame, samples: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every count-successful deployment crossed with every known taxon of its
    campaign, with the taxon's MaxN summed over stages, or 0."""
    abundance = checkpoint_dealt(taxon_totals(maxn_by_stage(points, samples)))
    return complete_count_from(abundance, successful_samples(samples), rows_per_task)


def positive_counts(points: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of :func:`complete_count` with a count above zero, without the zeros.

    Checks that only look at taxa seen with positive abundance (or at the
    taxa lists, which every campaign's positive rows already hold) read this
    sparse table, so they never build deployments x taxa.
    """
    return positive_counts_from(maxn_by_stage(points, samples))


def positive_counts_from(stage_maxn: DataFrame) -> DataFrame:
    """:func:`positive_counts` from stage-level MaxN of count-successful deployments."""
    known = (taxon_totals(stage_maxn).where(F.col("family") != "Unknown")
             .select(*SAMPLE_KEY, *TAXON, F.col("total_maxn").alias("count")))
    return with_scientific(known).select(*SAMPLE_KEY, *TAXON, "scientific", "count")


def fish_rows(kept: DataFrame) -> DataFrame:
    """One row per measured fish (``number`` = 1) of the kept length rows."""
    return kept.select(*SAMPLE_KEY, *TAXON,
                       F.explode(F.array_repeat(F.lit(1).cast("long"),
                                                F.col("number").cast("int"))).alias("number"),
                       *MEASURES)


def measured_fish(lengths: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of :func:`complete_length` with ``number`` = 1, without the zero rows.

    Zero rows carry no measurement, so measurement checks and positive-abundance
    checks give the same findings on this table as on the zero-filled one.
    """
    kept, _ = length_kept_rows(lengths, samples)
    return fish_rows(kept)


def length_sums(lengths: DataFrame, samples: DataFrame) -> DataFrame:
    """(campaignid, sample, taxon, fish): measured fish per deployment and taxon of the kept rows.

    The kept rows are the non-zero and the explicitly zero entries of
    :func:`complete_length`; ``fish`` is the number of one-fish rows the
    zero-filled table holds for the pair (0 when only a zero count was kept).
    """
    return length_sums_from(length_kept_rows(lengths, samples)[0])


def length_sums_from(kept: DataFrame) -> DataFrame:
    """:func:`length_sums` from the kept length rows."""
    copies = F.when(F.col("number") > 0, F.col("number")).otherwise(F.lit(0)).cast("long")
    return kept.groupBy(*SAMPLE_KEY, *TAXON).agg(F.sum(copies).alias("fish"))


def length_vs_maxn(positive: DataFrame, measured: DataFrame, count_samples: DataFrame,
                   length_samples: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Deployment-taxon pairs whose measured fish differ from MaxN in the zero-filled tables.

    The zero-filled count table is count-successful deployments x campaign
    taxa of ``positive``; the zero-filled length table is length-successful
    deployments x campaign taxa of ``measured`` (:func:`length_sums`).  A pair
    is reported when it is missing from the count table or its two figures
    differ.  Pairs in both tables where both figures are zero never differ, so
    only two kinds of pair are produced:

    * pairs of the sparse tables that the count table holds, compared
      directly;
    * pairs of the length table that the count table lacks (a deployment not
      count-successful, or a taxon its campaign never counted), all of which
      are findings, built by :func:`densify` for those deployments and taxa only.

    Work therefore grows with the inputs and the findings, not with
    deployments x taxa.
    """
    keys = [*SAMPLE_KEY, *TAXON]
    count_taxa = positive.select("campaignid", *TAXON).distinct()
    length_taxa = measured.select("campaignid", *TAXON).distinct()
    # Pairs of the sparse tables inside the count table.  Each side has one row per pair; stacked and
    # grouped, rows already dealt by deployment stay where they are.
    compared = (positive.select(*keys, "count").unionByName(measured.select(*keys, "fish"), allowMissingColumns=True)
                .groupBy(*keys).agg(F.max("fish").alias("fish"), F.max("count").alias("count"))
                .where(F.col("count").isNotNull() | (F.col("fish") > 0))
                .join(count_samples.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_semi")
                .join(F.broadcast(count_taxa), ["campaignid", *TAXON], "left_semi")
                .select(*keys, F.coalesce("fish", F.lit(0).cast("long")).alias("length_maxn"),
                        F.coalesce("count", F.lit(0.0)).alias("count"))
                .where(F.col("length_maxn") != F.col("count")))
    # Pairs of the length table outside the count table.
    only_length = length_samples.select(*SAMPLE_KEY).join(count_samples.select(*SAMPLE_KEY),
                                                          list(SAMPLE_KEY), "left_anti")
    both = length_samples.select(*SAMPLE_KEY).join(count_samples.select(*SAMPLE_KEY),
                                                   list(SAMPLE_KEY), "left_semi")
    uncounted_taxa = length_taxa.join(count_taxa, ["campaignid", *TAXON], "left_anti")
    outside = (densify(only_length, length_taxa, rows_per_task)
               .unionByName(densify(both, uncounted_taxa, rows_per_task))
               .join(measured.select(*keys, "fish"), keys, "left")
               .select(*keys, F.coalesce("fish", F.lit(0).cast("long")).alias("length_maxn"),
                       F.lit(None).cast("double").alias("count")))
    return compared.unionByName(outside)


def length_kept_rows(lengths: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned length rows of length-successful deployments, and the rows of unknown family."""
    ok = successful_samples(samples, "successful_length")
    rows = (lengths
            .withColumn("sample", F.coalesce("opcode", "sample"))
            .withColumn("species", pool_species("species"))
            .join(ok, list(SAMPLE_KEY), "left_semi"))
    return split_unknown_family(with_clean_taxa(rows))


def complete_length_parts(lengths: DataFrame, samples: DataFrame,
                          rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """The zero-filled length table and the kept rows dropped for a NULL ``number``.

    The cleaned rows feed the fish, the campaign taxon lists and the report
    of dropped rows, so they are checkpointed once.
    """
    checkpoint_root(lengths.sparkSession)
    kept, _ = length_kept_rows(lengths, samples)
    kept = kept.select(*SAMPLE_KEY, *TAXON, "number", *MEASURES).checkpoint()
    return complete_length_from(kept, samples, rows_per_task), kept.where(F.col("number").isNull())


def complete_length_from(kept: DataFrame, samples: DataFrame,
                         rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """:func:`complete_length` from the kept length rows."""
    fish = fish_rows(kept)
    taxa = kept.select("campaignid", *TAXON).distinct()
    measured = fish.select(*SAMPLE_KEY, *TAXON).distinct()
    zeros = (absent_taxa(successful_samples(samples, "successful_length"), measured, taxa, rows_per_task)
             .select(*SAMPLE_KEY, *TAXON, F.lit(0).cast("long").alias("number"),
                     *[F.lit(None).cast("double").alias(m) for m in MEASURES]))
    return fish.unionByName(zeros)


def complete_length(lengths: DataFrame, samples: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per measured fish (``number`` = 1), plus a zero row for each
    campaign taxon a length-successful deployment did not measure."""
    return complete_length_parts(lengths, samples, rows_per_task)[0]


def count_matrix(positive: DataFrame, ok_samples: DataFrame) -> DataFrame:
    """Deployment-by-taxon abundance as a ``map<scientific, count>`` per deployment.

    Built without the zero-filled rows: each campaign's taxa form a map of
    zeros (one row per campaign, small enough to send to every task), each
    deployment's non-zero counts a map of its own, and ``map_zip_with``
    overlays the second on the first.  Successful deployments of campaigns
    without any taxon get an empty map and a total of 0.  Counts of taxa
    sharing a display name add up.
    """
    empty = F.create_map().cast("map<string,double>")
    # One row per deployment; the campaigns' taxa are read from it too, so the
    # reduction behind it runs once.
    checkpoint_root(positive.sparkSession)
    seen = (positive.groupBy(*SAMPLE_KEY, "scientific").agg(F.sum("count").alias("count")).groupBy(*SAMPLE_KEY)
            .agg(F.map_from_entries(F.collect_list(F.struct("scientific", "count"))).alias("seen"),
                 F.sum("count").alias("total")))
    rows = seen.join(ok_samples.select(*SAMPLE_KEY), list(SAMPLE_KEY), "right").checkpoint()
    taxa = rows.select("campaignid", F.explode(F.map_keys("seen")).alias("scientific")).distinct()
    zeros = taxa.groupBy("campaignid").agg(
        F.map_from_entries(F.collect_list(F.struct("scientific", F.lit(0.0).alias("v")))).alias("zeros"))
    counts = F.map_zip_with(F.coalesce("zeros", empty), F.coalesce("seen", empty),
                            lambda _, zero, value: F.coalesce(value, zero))
    return (rows.join(F.broadcast(zeros), "campaignid", "left")
            .select(*SAMPLE_KEY, counts.alias("counts"),
                    F.coalesce("total", F.lit(0.0)).alias("total")))


def species_richness(positive: DataFrame, ok_samples: DataFrame) -> DataFrame:
    """Taxa present and total abundance per count-successful deployment, zeros included.

    ``positive`` holds the non-zero rows of the zero-filled count table
    (:func:`positive_counts`); a zero adds nothing to either figure, so the
    dense table is not needed.  Deployments without fish report 0 and 0.
    """
    per_sample = (positive.groupBy(*SAMPLE_KEY)
                  .agg(F.count(F.lit(1)).alias("n_taxa"), F.sum("count").alias("total_abundance")))
    return (ok_samples.join(per_sample, list(SAMPLE_KEY), "left")
            .select(*SAMPLE_KEY, F.coalesce("n_taxa", F.lit(0).cast("long")).alias("n_taxa"),
                    F.coalesce("total_abundance", F.lit(0.0)).alias("total_abundance")))


def frequency_of_occurrence(positive: DataFrame, ok_samples: DataFrame) -> DataFrame:
    """Share of a campaign's deployments where each taxon was seen, and its mean MaxN.

    Every count-successful deployment of a campaign is a row of the
    zero-filled table for each of the campaign's taxa, so the denominators are
    the campaign's deployment counts and the numerators sums over the
    non-zero rows.
    """
    n = ok_samples.groupBy("campaignid").agg(F.count(F.lit(1)).alias("n_samples"))
    per_taxon = (positive.groupBy("campaignid", *TAXON)
                 .agg(F.count(F.lit(1)).alias("n_present"), F.sum("count").alias("total")))
    return (per_taxon.join(n, "campaignid")
            .select("campaignid", *TAXON, "n_samples", "n_present",
                    (F.col("n_present") / F.col("n_samples")).alias("frequency"),
                    (F.col("total") / F.col("n_samples")).alias("mean_count")))


def length_frequency(fish: DataFrame, width: float = 50.0) -> DataFrame:
    """Measured fish per campaign, taxon and ``width``-mm length class (lower bound)."""
    return (fish.where((F.col("number") == 1) & F.col("length_mm").isNotNull())
            .withColumn("length_class",
                        F.lit(width) * F.floor(F.col("length_mm") / F.lit(width)).cast("double"))
            .groupBy("campaignid", *TAXON, "length_class")
            .agg(F.count(F.lit(1)).alias("n_fish")))


def region_abundance(positive: DataFrame, ok_samples: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean MaxN per marine region and taxon over the deployments placed in the region.

    ``regions`` holds one (campaignid, sample, marine_region) row per
    deployment.  A region's deployments count for a taxon when their campaign
    has the taxon, so the denominators come from deployment counts per region
    and campaign joined to each campaign's taxon list, and the sums from the
    non-zero rows; the zero-filled table is never built.
    """
    placed = ok_samples.join(regions.select(*SAMPLE_KEY, "marine_region"), list(SAMPLE_KEY))
    per_campaign = placed.groupBy("marine_region", "campaignid").agg(F.count(F.lit(1)).alias("_n"))
    # A few rows per campaign and taxon, with those of deployments without a region under NULL: the
    # taxa lists and the sums both come from them, so the counts are read once.
    checkpoint_root(positive.sparkSession)
    found = (positive.join(regions.select(*SAMPLE_KEY, "marine_region"), list(SAMPLE_KEY), "left")
             .groupBy("campaignid", "marine_region", *TAXON)
             .agg(F.count(F.lit(1)).alias("n_present"), F.sum("count").alias("total")).checkpoint())
    taxa = found.select("campaignid", *TAXON).distinct()
    n = (per_campaign.join(taxa, "campaignid")
         .groupBy("marine_region", *TAXON).agg(F.sum("_n").alias("n_samples")))
    seen = (found.groupBy("marine_region", *TAXON)
            .agg(F.sum("n_present").alias("n_present"), F.sum("total").alias("total")))
    return (n.join(seen, ["marine_region", *TAXON], "left")
            .select("marine_region", *TAXON, "n_samples",
                    F.coalesce("n_present", F.lit(0).cast("long")).alias("n_present"),
                    (F.coalesce("total", F.lit(0.0)) / F.col("n_samples")).alias("mean_count")))
