"""Column expressions for the survey rules.

Every helper returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.  The rules encode how the survey exports
are meant to be read: counts typed as text, placeholder species names,
missing family or genus spelled in several ways, and sums in which one
missing count voids the total.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAXON = ("family", "genus", "species")
SAMPLE_KEY = ("campaignid", "sample")

# Species spellings that mean "an unidentified species of this genus";
# they are pooled as ``spp`` before frame totals are taken.
SPECIES_PLACEHOLDERS = ("sp", "sp1", "sp2", "sp10")
POOLED_SPECIES = "spp"

# Spellings of a missing family, genus or species (compared exactly, case-sensitive).
MISSING_NAME_SPELLINGS = ("NA", "NANA", "unknown", "", " ")
UNKNOWN_NAME = "Unknown"

# A count typed as text is read only when it is a plain decimal number.
PLAIN_NUMBER = r"^\s*[0-9]+(\.[0-9]+)?\s*$"

# The accepted value of a success flag.
FLAG_YES = "Yes"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(c: str | Column, values: Iterable, include_null: bool = False) -> Column:
    """Two-valued membership: never NULL, so its negation keeps NULL rows."""
    test = F.coalesce(col(c).isin(list(values)), F.lit(False))
    if include_null:
        test = test | col(c).isNull()
    return test


def parse_number(c: str | Column) -> Column:
    """The value of text that is a plain decimal number, else NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).cast("double"))


def pool_species(c: str | Column = "species") -> Column:
    """``sp``, ``sp1``, ``sp2`` and ``sp10`` become ``spp``."""
    c = col(c)
    return F.when(is_in(c, SPECIES_PLACEHOLDERS), F.lit(POOLED_SPECIES)).otherwise(c)


def missing_name(c: str | Column) -> Column:
    return is_in(c, MISSING_NAME_SPELLINGS, include_null=True)


def clean_rank(c: str, rank: str) -> Column:
    """Missing family or genus becomes ``Unknown``; a missing species ``spp``."""
    fill = POOLED_SPECIES if rank == "species" else UNKNOWN_NAME
    return F.when(missing_name(c), F.lit(fill)).otherwise(F.col(c))


def with_clean_taxa(df: DataFrame) -> DataFrame:
    """Normalise the three taxon ranks (exact, case-sensitive spellings)."""
    return df.withColumns({rank: clean_rank(rank, rank) for rank in TAXON})


def paste(*parts: str | Column, sep: str = " ") -> Column:
    """Join parts with ``sep``, a NULL part printed as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(col(p), F.lit("NA")) for p in parts])


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (aggregate expression)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def finite(c: str | Column) -> Column:
    """The value, with NaN read as NULL so comparisons skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on shared ``keys`` where NULL matches NULL, keeping one copy of each key.

    Spark still plans this as a hash or sort-merge join on the keys.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.withColumns({k: F.coalesce(left[k], r[f"__r_{k}"]) for k in keys})
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def depth_bin(c: str | Column, width: float = 5.0) -> Column:
    """Bin centred on multiples of ``width``, closed on the right (17.5 -> 15, 17.6 -> 20)."""
    return F.lit(float(width)) * F.ceil(col(c) / F.lit(float(width)) - F.lit(0.5)).cast("double")


def method_of(campaignid: str | Column = "campaignid") -> Column:
    """Survey method encoded in a campaign id: baited video or drop camera."""
    c = col(campaignid)
    return (F.when(c.contains("stereo-BRUVs"), F.lit("stereo-BRUVs"))
            .when(c.contains("BOSS"), F.lit("BOSS")))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """``c`` with the first occurrence of ``prefix`` removed (later ones are kept)."""
    quoted = "\\Q" + prefix.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.regexp_replace(col(c), f"^(.*?){quoted}", "$1")


NUMERIC_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def numeric_text(c: str | Column) -> Column:
    """The numeric value of text, NULL when it is not a number."""
    text = col(c)
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).cast("double"))


def ensure_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each absent column of ``columns`` (name to type) as a typed NULL."""
    missing = {name: F.lit(None).cast(kind) for name, kind in columns.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
