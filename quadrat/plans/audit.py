"""Quality audit of a survey synthesis: every check, and one table of finding counts.

``run_checks`` builds each check as a lazy DataFrame over shared
intermediates (MaxN, zero-filled tables, uploads, regions).  ``audit_summary``
unions one count per check into a single plan, so Spark runs them as one job
and reuses the shuffles the checks have in common.  A check that finds rows
never stops the run; it only reports a larger count.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, TAXON
from quadrat.operators import abundance, checks, habitat, spatial, taxonomy, zerofill
from quadrat.plans import uploads
from quadrat.sources.exports import stage
from quadrat.session import checkpoint_dealt
from quadrat.sources.tables import SurveyTables

CHECK_ORDER = (
    "duplicate_samples", "duplicate_coordinates", "samples_without_counts",
    "samples_without_lengths", "orphan_observations", "periods_without_end",
    "samples_without_period", "observations_outside_period", "wrong_period_length",
    "points_without_number", "lengths_without_number", "length_vs_maxn",
    "count_length_reconciliation", "lengths_without_count", "synonyms_used",
    "out_of_region_taxa", "taxa_not_in_list", "length_outliers", "over_rms", "over_precision",
    "over_range", "missing_codes", "unmapped_labels", "wrong_point_count",
    "habitat_metadata_coverage", "deep_plants", "malformed_sample_ids", "lookup_key_conflicts",
)


@dataclass
class Survey:
    """The input tables of one audit, already restricted to the campaigns of interest."""

    samples: DataFrame
    points: DataFrame
    lengths: DataFrame
    periods: DataFrame
    seabed: DataFrame
    traits: DataFrame
    synonyms: DataFrame
    label_scheme: DataFrame
    classes: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(cls, t: SurveyTables) -> "Survey":
        return cls(t.survey_samples, t.frame_points, t.stereo_lengths, t.video_periods,
                   t.seabed_points, t.taxa_traits, t.taxon_synonyms, t.label_scheme,
                   t.benthic_classes, t.region_edges)

    def restricted(self, campaigns: DataFrame) -> "Survey":
        """The same survey limited to the campaign ids in ``campaigns``."""
        ids = F.broadcast(campaigns.select("campaignid").distinct())

        def keep(df: DataFrame) -> DataFrame:
            return df.join(ids, ["campaignid"], "left_semi")
        return Survey(keep(self.samples), keep(self.points), keep(self.lengths),
                      keep(self.periods), keep(self.seabed), self.traits, self.synonyms,
                      self.label_scheme, self.classes, self.edges)


@dataclass
class Intermediates:
    """Tables several checks share: the two reductions and what derives from them (the
    uploads, the rows these drop, the sparse counts and lengths), the regions and the
    resolved seabed points."""

    stage_maxn: DataFrame
    kept_lengths: DataFrame
    count_dropped: DataFrame
    length_dropped: DataFrame
    count_up: DataFrame
    length_up: DataFrame
    located: DataFrame
    resolved: DataFrame
    positive_count: DataFrame
    fish: DataFrame
    measured: DataFrame


def intermediates(s: Survey, materialize: bool = True) -> Intermediates:
    """The shared tables of an audit.

    Each fact table is reduced once: the annotations to stage-level MaxN, the
    stereo rows to their cleaned, gated rows.  The count upload (stages
    pooled), the non-zero counts, the fish and the per-taxon fish sums all
    derive from those two.  With ``materialize`` the two reductions and the
    region lookup are checkpointed to the session's checkpoint folder, so the
    checks that read them start from written rows.  Both reductions are dealt
    by deployment to the same tasks, so the checks, which group by deployment
    and more, find a deployment's rows in one place and shuffle none of them.
    No check of the audit needs the zero-filled tables.
    """
    stage_maxn = abundance.maxn_by_stage(s.points, s.samples)
    kept, length_dropped = zerofill.length_kept_rows(s.lengths, s.samples)
    located = spatial.nearest_region(s.samples, s.edges)
    if materialize:
        stage_maxn = checkpoint_dealt(stage_maxn)
        rows = kept.select(*SAMPLE_KEY, *TAXON, "number", *zerofill.MEASURES)
        kept = checkpoint_dealt(rows.repartition(stage_maxn.rdd.getNumPartitions(), *SAMPLE_KEY))
        located = located.checkpoint()
    count_up, count_dropped = uploads.count_upload_from(abundance.collapse_stages(stage_maxn), s.synonyms, s.traits)
    length_up = uploads.length_upload_from(kept.withColumn("opcode", F.col("sample")),
                                           s.synonyms, s.traits)
    return Intermediates(
        stage_maxn, kept, count_dropped, length_dropped, count_up, length_up, located,
        habitat.resolve_labels(s.seabed, s.label_scheme, s.classes),
        zerofill.positive_counts_from(stage_maxn), zerofill.fish_rows(kept),
        zerofill.length_sums_from(kept))


def habitat_tables(s: Survey, resolved: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cover, relief statistics, tidy summary) of a survey's seabed points."""
    cover = habitat.habitat_cover(habitat.benthos_counts(resolved))
    relief = habitat.relief_stats(habitat.relief_counts(resolved))
    return cover, relief, habitat.habitat_summary(s.samples, cover, relief)


def run_checks(s: Survey, im: Intermediates | None = None) -> dict[str, DataFrame]:
    """Every quality check of the survey, by name, as lazy DataFrames."""
    im = im or intermediates(s)
    # Checks that look only at positive abundance or at measured fish read the
    # sparse tables; only the count-against-length comparison needs the zeros.
    fish, seen, measured = im.fish, im.positive_count, im.measured
    _, _, summary = habitat_tables(s, im.resolved)
    found = {
        "duplicate_samples": checks.duplicate_samples(s.samples),
        "duplicate_coordinates": checks.duplicate_coordinates(s.samples),
        "samples_without_counts": checks.samples_without_counts(s.samples, s.points),
        "samples_without_lengths": checks.samples_without_lengths(s.samples, s.lengths),
        "orphan_observations": checks.orphan_observations(s.samples, s.points, s.lengths, s.periods),
        "periods_without_end": checks.periods_without_end(s.periods),
        "samples_without_period": checks.samples_without_period(s.samples, s.periods),
        "observations_outside_period": checks.observations_outside_period(s.points, s.lengths),
        "wrong_period_length": checks.wrong_period_length(s.periods),
        "points_without_number": checks.points_without_number(s.points),
        "lengths_without_number": checks.lengths_without_number(s.lengths),
        "length_vs_maxn": zerofill.length_vs_maxn(
            seen, measured,
            zerofill.successful_samples(s.samples),
            zerofill.successful_samples(s.samples, "successful_length")),
        "count_length_reconciliation": checks.count_length_reconciliation(
            im.count_up, im.length_up, s.samples),
        "lengths_without_count": checks.lengths_without_count(im.length_up, im.count_up),
        "synonyms_used": checks.synonyms_used(seen, measured, s.synonyms),
        "out_of_region_taxa": checks.out_of_region_taxa(
            seen, fish, s.synonyms, s.traits,
            spatial.sample_regions(im.located), taxonomy.taxon_regions(s.traits)),
        "taxa_not_in_list": checks.taxa_not_in_list(seen, fish, s.synonyms, s.traits),
        "length_outliers": checks.length_outliers(fish, s.synonyms, s.traits),
        "over_rms": checks.over_rms(fish),
        "over_precision": checks.over_precision(fish),
        "over_range": checks.over_range(fish),
        "missing_codes": checks.missing_codes(im.count_up, im.length_up),
        "unmapped_labels": habitat.unmapped_labels(im.resolved),
        "wrong_point_count": habitat.wrong_point_count(s.seabed, s.samples),
        "habitat_metadata_coverage": habitat.habitat_metadata_coverage(s.seabed, s.samples),
        "deep_plants": habitat.deep_plants(summary),
        "malformed_sample_ids": checks.malformed_sample_ids(s.samples),
        "lookup_key_conflicts": checks.lookup_key_conflicts(s.traits, s.synonyms, s.label_scheme),
    }
    return {name: found[name] for name in CHECK_ORDER}


def audit_summary(found: dict[str, DataFrame]) -> DataFrame:
    """One (check_name, n_rows) row per check, computed in a single plan."""
    out = None
    for name, df in found.items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("check_name"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def audit_by_campaign(found: dict[str, DataFrame], campaigns: DataFrame) -> DataFrame:
    """(campaignid, check_name, n_rows) for every campaign and check, zeros included.

    A check whose findings belong to no campaign has one row, with a NULL campaignid.
    """
    local = [name for name, df in found.items() if "campaignid" in df.columns]
    whole = {name: df for name, df in found.items() if name not in local}
    # Every campaign starts with 0 findings of each check.
    counts = campaigns.select("campaignid").distinct().select(
        "campaignid", F.explode(F.array(*map(F.lit, local))).alias("check_name"), F.lit(0).cast("long").alias("n_rows"))
    for name in local:
        counts = counts.unionByName(found[name].groupBy("campaignid").agg(F.count(F.lit(1)).alias("n_rows"))
                                    .select("campaignid", F.lit(name).alias("check_name"), "n_rows"))
    counts = counts.groupBy("campaignid", "check_name").agg(F.sum("n_rows").alias("n_rows"))
    if not whole:
        return counts
    return counts.unionByName(audit_summary(whole).select(F.lit(None).cast("string").alias("campaignid"), "check_name", "n_rows"))


def campaign_audit(s: Survey, campaigns: DataFrame, folder: str) -> DataFrame:
    """Audit the given campaigns end to end.

    Restricts the inputs to the campaigns, reduces the annotations and the
    stereo rows once each, stages the typed sheet and both zero-filled tables
    as Parquet under ``folder`` for later use, runs every check on the staged
    sheet and the two reductions, and returns finding counts per campaign.
    The rows of the staged tables and those that the reductions dropped (a
    NULL count in the length table, an unknown family in either upload) are
    counted beside the checks.
    """
    sub = s.restricted(campaigns)
    base = folder.rstrip("/")
    sub = replace(sub, samples=stage(sub.samples, f"{base}/metadata"))
    im = intermediates(sub)
    counts = zerofill.complete_count_from(abundance.taxon_totals(im.stage_maxn), zerofill.successful_samples(sub.samples))
    found = run_checks(sub, im)
    found["complete_count_rows"] = stage(counts, f"{base}/complete_count")
    found["complete_length_rows"] = stage(zerofill.complete_length_from(im.kept_lengths, sub.samples), f"{base}/complete_length")
    found["complete_length_null_number"] = im.kept_lengths.where(F.col("number").isNull())
    found["count_upload_unknown_family"] = im.count_dropped
    found["length_upload_unknown_family"] = im.length_dropped
    return audit_by_campaign(found, campaigns)
