"""Archive upload tables: counts, lengths and deployment metadata of a synthesis.

Each builder is a chain of DataFrame transformations ending in the upload's
columns.  Writing (one CSV per survey method, missing values as ``NA``) is a
separate step in :mod:`quadrat.sources.exports`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import FLAG_YES, TAXON, finite, pool_species, with_clean_taxa
from quadrat.operators.abundance import ADULT_STAGE, maxn_collapsed_stage, successful_samples
from quadrat.operators.taxonomy import (apply_synonyms, attach_codes, override_genera,
                                        split_unknown_family, with_scientific)

COUNT_UPLOAD_COLUMNS = ("campaignid", "sample", "family", "genus", "species", "count",
                        "stage", "scientific", "caab_code")
LENGTH_UPLOAD_COLUMNS = ("campaignid", "opcode", "caab_code", "count", "family", "genus",
                         "species", "length_mm", "precision_mm", "range_mm", "rms_mm", "stage")
METADATA_UPLOAD_COLUMNS = ("campaignid", "sample", "latitude_dd", "longitude_dd", "date_time",
                           "site", "location", "status", "depth_m", "observer_count",
                           "observer_length", "successful_count", "successful_length",
                           "successful_habitat_forward", "successful_habitat_backward")


def count_upload_from(collapsed: DataFrame, synonyms: DataFrame,
                      traits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The count upload from stage-pooled MaxN, and the rows dropped for an unknown family."""
    maxn = collapsed.withColumnRenamed("maxn", "count")
    kept, dropped = split_unknown_family(with_clean_taxa(maxn))
    coded = attach_codes(apply_synonyms(override_genera(kept), synonyms), traits)
    return with_scientific(coded).select(*COUNT_UPLOAD_COLUMNS), dropped


def count_upload_parts(points: DataFrame, samples: DataFrame | None, synonyms: DataFrame,
                       traits: DataFrame, accept: Iterable[str] = (FLAG_YES,)) -> tuple[DataFrame, DataFrame]:
    """The count upload and the rows dropped because their family is unknown.

    ``accept`` lists the spellings of the success flag that let a deployment
    in; without ``samples`` all are.
    """
    return count_upload_from(maxn_collapsed_stage(points, samples, accept), synonyms, traits)


def count_upload(points: DataFrame, samples: DataFrame, synonyms: DataFrame,
                 traits: DataFrame) -> DataFrame:
    """Peak individuals per deployment and taxon in one frame, stages pooled,
    for count-successful deployments, with cleaned, renamed and coded taxa."""
    return count_upload_parts(points, samples, synonyms, traits)[0]


def length_rows(lengths: DataFrame) -> DataFrame:
    """Stereo measurements and 3D points with one sample column (``opcode``, else ``sample``)."""
    return lengths.withColumn("opcode", F.coalesce("opcode", "sample"))


def length_upload_parts(lengths: DataFrame, samples: DataFrame, synonyms: DataFrame,
                        traits: DataFrame, accept: Iterable[str] = (FLAG_YES,)) -> tuple[DataFrame, DataFrame]:
    """The length upload and the rows dropped because their family is unknown."""
    ok = successful_samples(samples, "successful_length", accept).withColumnRenamed("sample", "opcode")
    rows = (length_rows(lengths)
            .withColumn("species", pool_species("species"))
            .join(ok, ["campaignid", "opcode"], "left_semi"))
    kept, dropped = split_unknown_family(with_clean_taxa(rows))
    return length_upload_from(kept, synonyms, traits), dropped


def length_upload_from(kept: DataFrame, synonyms: DataFrame, traits: DataFrame) -> DataFrame:
    """The length upload from cleaned rows of length-successful deployments with a known family.

    ``kept`` names the deployment ``opcode`` (or ``sample``, when it has no
    ``opcode`` column holding it).
    """
    staged = override_genera(kept.withColumn("stage", F.lit(ADULT_STAGE)))
    coded = attach_codes(apply_synonyms(staged, synonyms), traits)
    measures = {m: finite(m) for m in ("length_mm", "precision_mm", "range_mm", "rms_mm")}
    return (coded.withColumn("count", F.col("number")).withColumns(measures)
            .select(*LENGTH_UPLOAD_COLUMNS))


def length_upload(lengths: DataFrame, samples: DataFrame, synonyms: DataFrame,
                  traits: DataFrame) -> DataFrame:
    """One row per stereo measurement or 3D point of length-successful deployments,
    with cleaned, renamed and coded taxa."""
    return length_upload_parts(lengths, samples, synonyms, traits)[0]


def metadata_upload(samples: DataFrame) -> DataFrame:
    """Every deployment sheet row, columns copied unchanged, in the archive's order."""
    return samples.select(*METADATA_UPLOAD_COLUMNS)


__all__ = ["count_upload", "count_upload_parts", "length_upload", "length_upload_parts",
           "metadata_upload", "length_rows", "TAXON"]
