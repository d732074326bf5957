"""Migration of a legacy campaign's tables into the current upload forms.

The oldest campaign was exported with an older sheet layout, a ready-made
MaxN table and stereo lengths without precision or RMS.  These builders
rename, type and code those tables so they stack with newer campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import FLAG_YES, SAMPLE_KEY, TAXON, numeric_text
from quadrat.operators.abundance import ADULT_STAGE
from quadrat.operators.taxonomy import apply_synonyms, attach_codes

# The campaign whose tables are migrated from older forms.
LEGACY_CAMPAIGN = "2014-12_Quenda-Reef_stereo-BRUVs"
# Offset of the local times written in the legacy sheet.
LEGACY_UTC_OFFSET = "+08:00"
# Depth text meaning "not recorded"; it migrates to this value.
LEGACY_DEPTH_MISSING = "N/A"
LEGACY_DEPTH_FILL = 0.0
# Constants stamped on legacy lengths, which were measured without them.
LEGACY_LENGTH_CONSTANTS = {"precision_mm": 1.0, "rms_mm": 1.0, "number": 1, "stage": ADULT_STAGE}
UNKNOWN_OBSERVER = "Unknown"


LEGACY_METADATA_COLUMNS = ("campaignid", "sample", "latitude_dd", "longitude_dd", "date_time",
                           "depth_m", "observer_count", "observer_length", "location", "site",
                           "status", "successful_count", "successful_length")


def iso_date_time(date: str = "date", time: str = "time", offset: str = LEGACY_UTC_OFFSET):
    """``date`` + ``T`` + time (``HH:MM`` padded with ``:00``) + offset; NULL parts print ``NA``."""
    t = F.col(time)
    padded = F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)
    return F.concat(F.coalesce(F.col(date), F.lit("NA")), F.lit("T"),
                    F.coalesce(padded, F.lit("NA")), F.lit(offset))


def patchable(legacy: DataFrame) -> list[str]:
    """The columns of the legacy sheet that a patch may set: all but the deployment's key."""
    return [name for name in legacy.columns if name not in SAMPLE_KEY]


def patch_values(legacy: DataFrame, patches: DataFrame) -> DataFrame:
    """The legacy sheet with the corrections of ``patches`` (deployment key, field, value).

    A NULL value clears the field, which a patch that isn't there doesn't:
    each deployment's patches are gathered as a map from field to value, so
    that the two can be told apart.  Values are text; one that isn't a number
    clears a numeric field.  Fields that the sheet lacks change nothing.
    """
    # One value per field, so that copies of a patch don't clash.
    single = patches.where(F.col("field").isin(patchable(legacy))).groupBy(*SAMPLE_KEY, "field").agg(F.max(F.struct("value")).alias("to"))
    maps = single.groupBy(*SAMPLE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("field", "to"))).alias("_patches"))
    joined = legacy.join(maps, list(SAMPLE_KEY), "left")

    def corrected(name: str, kind: str):
        value = F.col("_patches")[name]["value"]
        new = value if kind == "string" else numeric_text(value).cast(kind)
        return F.when(F.map_contains_key("_patches", F.lit(name)), new).otherwise(F.col(name)).alias(name)

    return joined.select(*[corrected(name, kind) if name not in SAMPLE_KEY else name for name, kind in legacy.dtypes])


def legacy_metadata_migration(legacy: DataFrame, fill_depth: float = LEGACY_DEPTH_FILL,
                              patches: DataFrame | None = None) -> DataFrame:
    """Renamed columns, ISO-8601 timestamps, numeric depth and filled observers.

    ``patches`` (see :func:`patch_values`) corrects fields of named
    deployments in the legacy sheet before it is migrated.
    """
    if patches is not None:
        legacy = patch_values(legacy, patches)
    depth = F.when(F.col("depth") == LEGACY_DEPTH_MISSING, F.lit(fill_depth)).otherwise(numeric_text("depth"))
    observer = F.when(F.col("observer").isNull() & (F.col("successful_count") == FLAG_YES),
                      F.lit(UNKNOWN_OBSERVER)).otherwise(F.col("observer"))
    return legacy.select(
        "campaignid", "sample", F.col("latitude").alias("latitude_dd"),
        F.col("longitude").alias("longitude_dd"), iso_date_time().alias("date_time"),
        depth.alias("depth_m"), observer.alias("observer_count"),
        F.lit(UNKNOWN_OBSERVER).alias("observer_length"),
        "location", "site", "status", "successful_count", "successful_length")


def legacy_count_migration(legacy_maxn: DataFrame, synonyms: DataFrame, traits: DataFrame) -> DataFrame:
    """Positive MaxN rows renamed, one peak row per deployment and taxon, coded, stage AD.

    Rows whose taxon has no code are dropped, as the legacy upload did.
    """
    renamed = apply_synonyms(legacy_maxn.where(F.col("maxn") > 0), synonyms)
    peak = renamed.groupBy(*SAMPLE_KEY, *TAXON).agg(F.max("maxn").alias("count"))
    return (attach_codes(peak, traits, drop_unmatched=True)
            .select(*SAMPLE_KEY, *TAXON, "count", "caab_code", F.lit(ADULT_STAGE).alias("stage")))


def legacy_length_migration(lengths: DataFrame, synonyms: DataFrame, traits: DataFrame) -> DataFrame:
    """Legacy stereo lengths with the legacy constants, renamed and coded taxa."""
    rows = lengths.withColumn("sample", F.coalesce("opcode", "sample"))
    renamed = apply_synonyms(rows.select(*SAMPLE_KEY, *TAXON, "length_mm", "range_mm"), synonyms)
    stamped = renamed.withColumns({
        "precision_mm": F.lit(LEGACY_LENGTH_CONSTANTS["precision_mm"]),
        "rms_mm": F.lit(LEGACY_LENGTH_CONSTANTS["rms_mm"]),
        "number": F.lit(LEGACY_LENGTH_CONSTANTS["number"]).cast("long"),
        "stage": F.lit(LEGACY_LENGTH_CONSTANTS["stage"])})
    return (attach_codes(stamped, traits)
            .select(*SAMPLE_KEY, *TAXON, "length_mm", "range_mm", "precision_mm", "rms_mm",
                    "number", "caab_code", "stage"))


def legacy_habitat_migration(points: DataFrame, legacy: DataFrame) -> DataFrame:
    """Habitat points of deployments that the migrated legacy sheet knows (exact text)."""
    known = legacy.select(*SAMPLE_KEY).distinct()
    return points.join(known, list(SAMPLE_KEY), "left_semi").select(*points.columns)


def corrected_uploads(sheet: DataFrame, patches: DataFrame, exclusions: DataFrame, lengths: DataFrame) -> dict[str, DataFrame]:
    """The legacy campaign's metadata and lengths after its listed corrections, and what these did.

    ``lengths`` are migrated legacy lengths; ``exclusions`` (deployment key and
    taxon, exactly as after renaming) withdraws some.  ``idle_patches`` and
    ``idle_exclusions`` hold the corrections that match nothing.
    """
    keys = [*SAMPLE_KEY, *TAXON]
    listed = exclusions.select(*keys).distinct()
    on_sheet = F.col("field").isin(patchable(sheet))
    applied = patches.where(on_sheet).join(sheet.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_semi")
    return {
        "metadata": legacy_metadata_migration(sheet, patches=patches),
        "length": lengths.join(listed, keys, "left_anti").select(*lengths.columns),
        "withdrawn": lengths.join(listed, keys, "left_semi").select(*lengths.columns),
        "idle_patches": patches.join(applied.select(*SAMPLE_KEY, "field"), [*SAMPLE_KEY, "field"], "left_anti").select(*patches.columns),
        "idle_exclusions": listed.join(lengths, keys, "left_anti"),
    }


def correction_summary(metadata: DataFrame, kept: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Each migrated deployment with the number of its lengths that stay and that are withdrawn."""
    rows = kept.select(*SAMPLE_KEY, F.lit(0).alias("out")).unionByName(withdrawn.select(*SAMPLE_KEY, F.lit(1).alias("out")))
    counts = rows.groupBy(*SAMPLE_KEY).agg(F.count_if(F.col("out") == 0).alias("lengths_kept"), F.count_if(F.col("out") == 1).alias("lengths_withdrawn"))
    return metadata.join(counts, list(SAMPLE_KEY), "left").select(*metadata.columns, *[
        F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("lengths_kept", "lengths_withdrawn")])
