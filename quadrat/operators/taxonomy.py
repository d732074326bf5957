"""Taxon harmonisation: superseded names, genus rules, codes and life-history lookups.

The lookups (synonyms, life-history list) are fixed-size lookup tables.
They are joined with plain equi-joins on the taxon key; Spark broadcasts
them because their scanned size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join if a lookup ever grows past it.  Each
lookup is reduced to unique keys before joining so it cannot multiply rows
by accident, except where one row per listed code is the intended result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import TAXON, UNKNOWN_NAME, paste

CORRECTED = ("family_correct", "genus_correct", "species_correct")

# Genus rules applied to the synthesis uploads, in order:
# these genera belong to family Aracanidae, and genus Dasyatis is now Bathytoshia.
GENUS_FAMILY_RULES = (("Anoplocapros", "Aracanidae"), ("Aracana", "Aracanidae"))
GENUS_RENAMES = (("Dasyatis", "Bathytoshia"),)


def unique_synonyms(synonyms: DataFrame) -> DataFrame:
    """One row per old name (copies of a row collapse)."""
    return synonyms.select(*TAXON, *CORRECTED).dropDuplicates(list(TAXON))


def apply_synonyms(df: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Replace each rank by its correction where the correction is not NULL (one hop).

    Matching is on the exact (family, genus, species); rows without a match
    keep their names.  Renamed taxa that coincide with others stay separate rows.
    """
    syn = unique_synonyms(synonyms)
    joined = df.join(syn, list(TAXON), "left")
    renamed = joined.withColumns({
        rank: F.coalesce(F.col(fix), F.col(rank)) for rank, fix in zip(TAXON, CORRECTED)})
    return renamed.select(*df.columns)


def override_genera(df: DataFrame) -> DataFrame:
    """Apply the fixed genus rules: family fixes first, then genus renames."""
    family = F.col("family")
    for genus, fam in GENUS_FAMILY_RULES:
        family = F.when(F.col("genus") == genus, F.lit(fam)).otherwise(family)
    df = df.withColumn("family", family)
    genus_col = F.col("genus")
    for old, new in GENUS_RENAMES:
        genus_col = F.when(F.col("genus") == old, F.lit(new)).otherwise(genus_col)
    return df.withColumn("genus", genus_col)


def taxon_codes(traits: DataFrame) -> DataFrame:
    """Distinct (family, genus, species, caab_code) of the life-history list."""
    return traits.select(*TAXON, "caab_code").distinct()


def attach_codes(df: DataFrame, traits: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Add ``caab_code`` by exact taxon; a taxon listed with two codes gives two rows."""
    return df.join(taxon_codes(traits), list(TAXON), "inner" if drop_unmatched else "left")


def split_unknown_family(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with family ``Unknown`` removed, and the removed rows for reporting."""
    unknown = F.col("family") == UNKNOWN_NAME
    return df.where(~unknown), df.where(unknown)


def with_scientific(df: DataFrame) -> DataFrame:
    return df.withColumn("scientific", paste(*TAXON))


def taxon_regions(traits: DataFrame) -> DataFrame:
    """One row per listed taxon and marine region where it is recorded."""
    return (traits
            .select(*TAXON, "caab_code", F.explode(F.array_distinct("marine_region")).alias("marine_region"))
            .where(F.col("marine_region").isNotNull())
            .distinct())


# Plausible length of a fish as fractions of its taxon's recorded maximum.
MIN_LENGTH_FRACTION = 0.15
MAX_LENGTH_FRACTION = 0.85


def length_bounds(traits: DataFrame, lo: float = MIN_LENGTH_FRACTION,
                  hi: float = MAX_LENGTH_FRACTION) -> DataFrame:
    """Plausible length range of each listed taxon that has a recorded maximum."""
    return (traits.where(F.col("length_max_mm").isNotNull())
            .select(*TAXON, "caab_code", "length_max_mm",
                    (F.lit(lo) * F.col("length_max_mm")).alias("min_length_mm"),
                    (F.lit(hi) * F.col("length_max_mm")).alias("max_length_mm")))
