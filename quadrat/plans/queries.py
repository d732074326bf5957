"""Named survey queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  They are thin
compositions of the operators in :mod:`quadrat.operators` and the jobs in
:mod:`quadrat.plans`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators import (abundance, checks, comparisons, habitat, models, sketches, spatial, spelling, summaries,
                               taxonomy, zerofill)
from quadrat.operators.abundance import successful_samples
from quadrat.plans import audit, legacy, roundtrip, uploads
from quadrat.session import checkpoint_dealt, run_folder
from quadrat.sources.exports import stage
from quadrat.sources.tables import SurveyTables, stream_source
from quadrat.streaming import length_alerts


def _t(spark: SparkSession, root: str) -> SurveyTables:
    return SurveyTables(spark, root)


def _is_legacy(campaignid: str = legacy.LEGACY_CAMPAIGN) -> Column:
    """Rows of the oldest campaign, whose tables are migrated from older forms."""
    return F.col("campaignid") == campaignid


# --- abundance -------------------------------------------------------------

def frame_totals(spark: SparkSession, root: str) -> DataFrame:
    """Individuals of each taxon and stage in each annotated frame."""
    return abundance.frame_totals(_t(spark, root).frame_points)


def maxn_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """MaxN per deployment, taxon and stage for count-successful deployments."""
    t = _t(spark, root)
    return abundance.maxn_by_stage(t.frame_points, t.survey_samples)


def maxn_collapsed_stage(spark: SparkSession, root: str) -> DataFrame:
    """MaxN per deployment and taxon with stages pooled after frame totals."""
    t = _t(spark, root)
    return abundance.maxn_collapsed_stage(t.frame_points, t.survey_samples)


def maxn_peak_frame(spark: SparkSession, root: str) -> DataFrame:
    """The frame where each deployment's taxon and stage reached its MaxN."""
    return abundance.maxn_peak_frame(_t(spark, root).frame_points)


def taxon_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stage-level MaxN summed over stages per deployment and cleaned taxon."""
    t = _t(spark, root)
    return abundance.taxon_totals(abundance.maxn_by_stage(t.frame_points, t.survey_samples))


# --- uploads ---------------------------------------------------------------

def count_upload(spark: SparkSession, root: str) -> DataFrame:
    """The archive's count upload."""
    t = _t(spark, root)
    return uploads.count_upload(t.frame_points, t.survey_samples, t.taxon_synonyms, t.taxa_traits)


def length_upload(spark: SparkSession, root: str) -> DataFrame:
    """The archive's length upload."""
    t = _t(spark, root)
    return uploads.length_upload(t.stereo_lengths, t.survey_samples, t.taxon_synonyms, t.taxa_traits)


def metadata_upload(spark: SparkSession, root: str) -> DataFrame:
    """The archive's metadata upload."""
    return uploads.metadata_upload(_t(spark, root).survey_samples)


# --- zero-filled tables ----------------------------------------------------

def complete_count(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled abundance per count-successful deployment and campaign taxon."""
    t = _t(spark, root)
    return zerofill.complete_count(t.frame_points, t.survey_samples)


def complete_length(spark: SparkSession, root: str) -> DataFrame:
    """One row per measured fish plus zero rows for unmeasured campaign taxa."""
    t = _t(spark, root)
    return zerofill.complete_length(t.stereo_lengths, t.survey_samples)


def count_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Deployment-by-taxon abundance map per count-successful deployment."""
    t = _t(spark, root)
    return zerofill.count_matrix(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                 successful_samples(t.survey_samples))


def species_richness(spark: SparkSession, root: str) -> DataFrame:
    """Taxa present and total abundance per count-successful deployment."""
    t = _t(spark, root)
    return zerofill.species_richness(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                     successful_samples(t.survey_samples))


def frequency_of_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Share of deployments where each taxon was seen, with its mean MaxN."""
    t = _t(spark, root)
    return zerofill.frequency_of_occurrence(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                            successful_samples(t.survey_samples))


def length_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Measured fish per campaign, taxon and 50 mm length class."""
    t = _t(spark, root)
    return zerofill.length_frequency(zerofill.measured_fish(t.stereo_lengths, t.survey_samples))


# --- lookups -----------------------------------------------------------------

def taxon_regions(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed taxon and marine region where it is recorded."""
    return taxonomy.taxon_regions(_t(spark, root).taxa_traits)


def length_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Plausible length range per listed taxon."""
    return taxonomy.length_bounds(_t(spark, root).taxa_traits)


# --- checks on the deployment sheet and observations ------------------------------

def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Deployments entered more than once on the sheet."""
    return checks.duplicate_samples(_t(spark, root).survey_samples)


def duplicate_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows sharing an exact position with another row."""
    return checks.duplicate_coordinates(_t(spark, root).survey_samples)


def malformed_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose sample id is missing, empty or padded."""
    return checks.malformed_sample_ids(_t(spark, root).survey_samples)


def samples_without_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sheet deployments with no frame annotation."""
    t = _t(spark, root)
    return checks.samples_without_counts(t.survey_samples, t.frame_points)


def samples_without_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Sheet deployments with no stereo measurement or 3D point."""
    t = _t(spark, root)
    return checks.samples_without_lengths(t.survey_samples, t.stereo_lengths)


def samples_without_period(spark: SparkSession, root: str) -> DataFrame:
    """Sheet deployments with no annotated period."""
    t = _t(spark, root)
    return checks.samples_without_period(t.survey_samples, t.video_periods)


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observed deployments the sheet does not list."""
    t = _t(spark, root)
    return checks.orphan_observations(t.survey_samples, t.frame_points, t.stereo_lengths,
                                      t.video_periods)


def periods_without_end(spark: SparkSession, root: str) -> DataFrame:
    """Periods opened but never closed."""
    return checks.periods_without_end(_t(spark, root).video_periods)


def wrong_period_length(spark: SparkSession, root: str) -> DataFrame:
    """Periods whose rounded duration is not the method's standard length."""
    return checks.wrong_period_length(_t(spark, root).video_periods)


def observations_outside_period(spark: SparkSession, root: str) -> DataFrame:
    """Annotations and measurements without a period label."""
    t = _t(spark, root)
    return checks.observations_outside_period(t.frame_points, t.stereo_lengths)


def points_without_number(spark: SparkSession, root: str) -> DataFrame:
    """Frame annotations without a usable count."""
    return checks.points_without_number(_t(spark, root).frame_points)


def lengths_without_number(spark: SparkSession, root: str) -> DataFrame:
    """Stereo rows without a usable count."""
    return checks.lengths_without_number(_t(spark, root).stereo_lengths)


# --- checks on counts, lengths and taxa ------------------------------------------------

def length_vs_maxn(spark: SparkSession, root: str) -> DataFrame:
    """Deployment-taxon pairs whose measured fish differ from MaxN."""
    t = _t(spark, root)
    samples = t.survey_samples
    # Both are read several times.
    return zerofill.length_vs_maxn(checkpoint_dealt(zerofill.positive_counts(t.frame_points, samples)),
                                   checkpoint_dealt(zerofill.length_sums(t.stereo_lengths, samples)),
                                   successful_samples(samples),
                                   successful_samples(samples, "successful_length"))


def count_length_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Count against length totals per deployment, taxon and stage, with excesses."""
    return checks.count_length_reconciliation(count_upload(spark, root), length_upload(spark, root),
                                              _t(spark, root).survey_samples)


def lengths_without_count(spark: SparkSession, root: str) -> DataFrame:
    """Taxa measured in a deployment but never counted there."""
    return checks.lengths_without_count(length_upload(spark, root), count_upload(spark, root))


def synonyms_used(spark: SparkSession, root: str) -> DataFrame:
    """Superseded names present in the zero-filled tables."""
    t = _t(spark, root)
    return checks.synonyms_used(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                zerofill.length_sums(t.stereo_lengths, t.survey_samples),
                                t.taxon_synonyms)


def taxa_not_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Taxa seen with positive abundance that the life-history list lacks."""
    t = _t(spark, root)
    return checks.taxa_not_in_list(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                   zerofill.measured_fish(t.stereo_lengths, t.survey_samples),
                                   t.taxon_synonyms, t.taxa_traits)


def unlisted_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The listed taxa closest in spelling to each taxon that the life-history list lacks."""
    return spelling.unlisted_name_suggestions(taxa_not_in_list(spark, root), _t(spark, root).taxa_traits)


def out_of_region_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Listed taxa seen in a region where the life-history list never recorded them."""
    t = _t(spark, root)
    located = spatial.nearest_region(t.survey_samples, t.region_edges)
    return checks.out_of_region_taxa(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                     zerofill.measured_fish(t.stereo_lengths, t.survey_samples),
                                     t.taxon_synonyms, t.taxa_traits,
                                     spatial.sample_regions(located), taxonomy.taxon_regions(t.taxa_traits))


def length_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Measured fish outside their taxon's plausible length range."""
    t = _t(spark, root)
    return checks.length_outliers(zerofill.measured_fish(t.stereo_lengths, t.survey_samples),
                                  t.taxon_synonyms, t.taxa_traits)


def over_rms(spark: SparkSession, root: str) -> DataFrame:
    """Measurements whose RMS error exceeds the limit."""
    t = _t(spark, root)
    return checks.over_rms(zerofill.measured_fish(t.stereo_lengths, t.survey_samples))


def over_precision(spark: SparkSession, root: str) -> DataFrame:
    """Measurements whose precision is worse than the limit."""
    t = _t(spark, root)
    return checks.over_precision(zerofill.measured_fish(t.stereo_lengths, t.survey_samples))


def over_range(spark: SparkSession, root: str) -> DataFrame:
    """Measurements taken too far from the cameras."""
    t = _t(spark, root)
    return checks.over_range(zerofill.measured_fish(t.stereo_lengths, t.survey_samples))


def missing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows without a taxon code."""
    return checks.missing_codes(count_upload(spark, root), length_upload(spark, root))


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that occur more than once."""
    t = _t(spark, root)
    return checks.lookup_key_conflicts(t.taxa_traits, t.taxon_synonyms, t.label_scheme)


# --- summaries -----------------------------------------------------------------------------

def campaign_effort(spark: SparkSession, root: str) -> DataFrame:
    """Deployments per campaign, all and successful, with grand totals."""
    return summaries.campaign_effort(_t(spark, root).survey_samples)


def samples_with_data(spark: SparkSession, root: str) -> DataFrame:
    """Deployments per campaign on the sheet and in each upload."""
    return summaries.samples_with_data(_t(spark, root).survey_samples, count_upload(spark, root),
                                       length_upload(spark, root))


def total_fish(spark: SparkSession, root: str) -> DataFrame:
    """Individuals counted and measured per campaign."""
    return summaries.total_fish(count_upload(spark, root), length_upload(spark, root))


def column_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and frequencies of the sheet's audit columns."""
    return summaries.column_domains(_t(spark, root).survey_samples)


def taxon_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned taxa of the frame annotations."""
    t = _t(spark, root)
    return summaries.taxon_dictionary(t.frame_points, t.taxa_traits)


def survey_centre(spark: SparkSession, root: str) -> DataFrame:
    """Mean deployment position per campaign."""
    return summaries.survey_centre(_t(spark, root).survey_samples)


def depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Deployments per 5 m depth bin."""
    return summaries.depth_histogram(_t(spark, root).survey_samples)


# --- spatial ----------------------------------------------------------------------------------

def nearest_region(spark: SparkSession, root: str) -> DataFrame:
    """Marine region of each deployment position."""
    t = _t(spark, root)
    return spatial.nearest_region(t.survey_samples, t.region_edges)


def region_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Mean MaxN per marine region and taxon, zeros included."""
    t = _t(spark, root)
    regions = spatial.one_region_per_sample(spatial.nearest_region(t.survey_samples, t.region_edges))
    return zerofill.region_abundance(zerofill.positive_counts(t.frame_points, t.survey_samples),
                                     successful_samples(t.survey_samples), regions)


# --- habitat ------------------------------------------------------------------------------------

def resolved_seabed_points(spark: SparkSession, root: str) -> DataFrame:
    """Seabed points with class code and hierarchy levels."""
    t = _t(spark, root)
    return habitat.resolve_labels(t.seabed_points, t.label_scheme, t.benthic_classes)


def benthos_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Habitat points per deployment and seabed class."""
    return habitat.benthos_counts(resolved_seabed_points(spark, root))


def relief_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Relief points per deployment and relief class."""
    return habitat.relief_counts(resolved_seabed_points(spark, root))


def habitat_upload_benthos(spark: SparkSession, root: str) -> DataFrame:
    """Archive habitat upload of scorable habitat points."""
    return habitat.habitat_upload_benthos(resolved_seabed_points(spark, root))


def habitat_upload_relief(spark: SparkSession, root: str) -> DataFrame:
    """Archive relief upload of scorable relief points."""
    return habitat.habitat_upload_relief(resolved_seabed_points(spark, root))


def habitat_cover(spark: SparkSession, root: str) -> DataFrame:
    """Broad habitat cover per deployment, zero-filled, with reef."""
    return habitat.habitat_cover(benthos_label_counts(spark, root))


def habitat_wide(spark: SparkSession, root: str) -> DataFrame:
    """Habitat cover with one column per broad class."""
    return habitat.habitat_cover_wide(benthos_label_counts(spark, root))


def habitat_presence(spark: SparkSession, root: str) -> DataFrame:
    """Presence or absence of each broad class per deployment."""
    return habitat.habitat_presence(habitat_cover(spark, root))


def relief_stats(spark: SparkSession, root: str) -> DataFrame:
    """Point-weighted relief mean and deviation per deployment."""
    return habitat.relief_stats(relief_label_counts(spark, root))


def relief_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Relief points per deployment and score."""
    return habitat.relief_distribution(relief_label_counts(spark, root))


def habitat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows with cover by class and relief statistics."""
    return habitat.habitat_summary(_t(spark, root).survey_samples, habitat_cover(spark, root),
                                   relief_stats(spark, root))


def deep_plants(spark: SparkSession, root: str) -> DataFrame:
    """Plants recorded deeper than 70 m."""
    return habitat.deep_plants(habitat_summary(spark, root))


def depth_by_habitat(spark: SparkSession, root: str) -> DataFrame:
    """Point-weighted depth histogram per broad class."""
    return habitat.depth_by_habitat(habitat_summary(spark, root))


def wrong_point_count(spark: SparkSession, root: str) -> DataFrame:
    """Deployments whose annotated point count differs from 20 per successful view."""
    t = _t(spark, root)
    return habitat.wrong_point_count(t.seabed_points, t.survey_samples)


def habitat_metadata_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Habitat deployments missing from the sheet and the reverse."""
    t = _t(spark, root)
    return habitat.habitat_metadata_coverage(t.seabed_points, t.survey_samples)


def unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label lineages with no class code or no broad group."""
    return habitat.unmapped_labels(resolved_seabed_points(spark, root))


def abundance_with_habitat(spark: SparkSession, root: str) -> DataFrame:
    """Richness and abundance per deployment beside reef share and relief."""
    return habitat.abundance_with_habitat(species_richness(spark, root), habitat_cover(spark, root),
                                          relief_stats(spark, root))


# --- legacy campaign ---------------------------------------------------------------------------

def legacy_metadata_migration(spark: SparkSession, root: str) -> DataFrame:
    """The legacy deployment sheet in the current metadata form."""
    return legacy.legacy_metadata_migration(_t(spark, root).legacy_samples)


def legacy_count_migration(spark: SparkSession, root: str) -> DataFrame:
    """The legacy MaxN table in the count upload form."""
    t = _t(spark, root)
    return legacy.legacy_count_migration(t.legacy_maxn, t.taxon_synonyms, t.taxa_traits)


def legacy_length_migration(spark: SparkSession, root: str) -> DataFrame:
    """The legacy campaign's stereo lengths in the length upload form."""
    t = _t(spark, root)
    return legacy.legacy_length_migration(t.stereo_lengths.where(_is_legacy()), t.taxon_synonyms, t.taxa_traits)


def legacy_habitat_migration(spark: SparkSession, root: str) -> DataFrame:
    """The legacy campaign's habitat points of deployments its sheet knows."""
    t = _t(spark, root)
    return legacy.legacy_habitat_migration(t.seabed_points.where(_is_legacy()), t.legacy_samples)


def legacy_sample_patches(spark: SparkSession, root: str) -> DataFrame:
    """The legacy deployments after their listed corrections, with the lengths kept and withdrawn.

    The corrected uploads, and the corrections that match nothing, are written to the session's shared folder.
    """
    t = _t(spark, root)
    folder = run_folder(spark, "legacy-corrections")
    found = {name: stage(df, f"{folder}/{name}") for name, df in legacy.corrected_uploads(
        t.legacy_samples, t.legacy_patches, t.legacy_exclusions, legacy_length_migration(spark, root)).items()}
    return legacy.correction_summary(found["metadata"], found["length"], found["withdrawn"])


def metadata_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Deployments present in only one version of the legacy campaign's sheet."""
    t = _t(spark, root)
    return checks.metadata_version_diff(t.legacy_samples.where(_is_legacy()), t.survey_samples.where(_is_legacy()))


# --- comparisons -----------------------------------------------------------------------------

def status_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Mean MaxN in fished and no-take zones per campaign and taxon, zeros included.

    Deployments without one clear zone are left out and written to the session's shared folder.
    """
    t = _t(spark, root)
    zones = comparisons.sample_zones(t.survey_samples)
    stage(zones.where("status IS NULL"), run_folder(spark, "deployments-without-zone"))
    return comparisons.status_abundance(zerofill.positive_counts(t.frame_points, t.survey_samples), zones)


def length_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Median lengths in fished and no-take zones per campaign and taxon."""
    t = _t(spark, root)
    return comparisons.length_by_zone(zerofill.measured_fish(t.stereo_lengths, t.survey_samples),
                                      comparisons.sample_zones(t.survey_samples, "successful_length"))


def abundance_change(spark: SparkSession, root: str) -> DataFrame:
    """Mean count of each taxon against the survey before, the legacy campaign included."""
    counts = count_upload(spark, root).unionByName(legacy_count_migration(spark, root), allowMissingColumns=True)
    return comparisons.abundance_change(counts.where("caab_code IS NOT NULL"), successful_samples(_t(spark, root).survey_samples))


def taxa_by_effort(spark: SparkSession, root: str) -> DataFrame:
    """Expected number of taxa for each number of deployments of a campaign."""
    t = _t(spark, root)
    return comparisons.taxa_by_effort(zerofill.positive_counts(t.frame_points, t.survey_samples), successful_samples(t.survey_samples))


def habitat_association(spark: SparkSession, root: str) -> DataFrame:
    """How each taxon's presence depends on depth, reef cover and relief."""
    t = _t(spark, root)
    sites = models.habitat_of_samples(t.survey_samples, habitat_cover(spark, root), relief_stats(spark, root))
    return models.habitat_association(zerofill.positive_counts(t.frame_points, t.survey_samples), successful_samples(t.survey_samples), sites)


def maxn_by_soak_time(spark: SparkSession, root: str) -> DataFrame:
    """Share of each campaign's MaxN reached by each minute of video."""
    t = _t(spark, root)
    return comparisons.maxn_by_soak_time(t.frame_points, t.survey_samples)


def upload_by_success_flag(spark: SparkSession, root: str) -> DataFrame:
    """What the count upload would hold under each spelling of the success flag."""
    t = _t(spark, root)
    upload = uploads.count_upload_parts(t.frame_points, None, t.taxon_synonyms, t.taxa_traits)[0]
    return comparisons.upload_by_success_flag(upload, t.survey_samples)


# --- audit, staging and round trips ----------------------------------------------------------

def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts of every quality check."""
    return audit.audit_summary(audit.run_checks(audit.Survey.from_tables(_t(spark, root))))


def campaign_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-campaign audit of every campaign on the sheet, with staged dense tables."""
    t = _t(spark, root)
    campaigns = t.survey_samples.select("campaignid").distinct()
    return audit.campaign_audit(audit.Survey.from_tables(t), campaigns,
                                run_folder(spark, "campaign-audit"))


def upload_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the three uploads as CSV, read them back and compare."""
    tables = {"count": count_upload(spark, root), "length": length_upload(spark, root),
              "metadata": metadata_upload(spark, root)}
    return roundtrip.upload_round_trip(spark, tables, run_folder(spark, "upload-round-trip"))


def stage_typed_intermediates(spark: SparkSession, root: str) -> DataFrame:
    """Stage typed metadata and both zero-filled tables, reload and compare."""
    tables = {"metadata": _t(spark, root).survey_samples, "complete_count": complete_count(spark, root),
              "complete_length": complete_length(spark, root)}
    return roundtrip.stage_and_reload(spark, tables, run_folder(spark, "staging"))


# --- approximate summaries ------------------------------------------------------------------

def approx_samples_per_taxon(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deployments per taxon across the synthesis."""
    return sketches.approx_samples_per_taxon(_t(spark, root).frame_points)


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of length per taxon."""
    return sketches.approx_length_quantiles(_t(spark, root).stereo_lengths)


def label_lineage_check(spark: SparkSession, root: str) -> DataFrame:
    """Label lineages rebuilt from parent links and compared with the stored text."""
    return habitat.label_lineage_check(_t(spark, root).label_scheme)


# --- streams ------------------------------------------------------------------------------------


def stream_length_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stereo measurements breaking a quality limit, flagged as they arrive."""
    t = _t(spark, root)
    folder = run_folder(spark, "stream-length-alerts")
    source, options = stream_source(root, "stereo_lengths")
    length_alerts.run_length_alerts(spark, source, t.stereo_lengths.schema, f"{folder}/alerts",
                                    f"{folder}/checkpoint", source_options=options)
    return length_alerts.read_alerts(spark, f"{folder}/alerts")
