"""The listed names nearest in spelling to names that a list lacks.

Comparing every name with every listed one isn't needed.  Distances between spellings obey the
triangle inequality, so a listed name can only lie within a radius of a name if both are about
equally far from a third one.  Listed names are therefore filed under a landmark and their
distance to it, and looked up there with a radius that doubles until something is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import POOLED_SPECIES, TAXON, UNKNOWN_NAME
from quadrat.session import checkpoint_root

# Listed names that others are filed under; their number is fixed, whatever the list's length.
LANDMARKS = 24
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _distances(name: str, landmarks: list[str]) -> Column:
    return F.array(*[F.levenshtein(name, F.lit(landmark)) for landmark in landmarks])


def nearest_names(names: DataFrame, listed: DataFrame, landmarks: int = LANDMARKS) -> DataFrame:
    """For each of ``names`` (name), the rows of ``listed`` (near_name) at the smallest edit distance.

    Columns: name, near_name, distance; all ties are kept, however large the
    distance.  Both inputs hold each name once and no NULL.  An edit inserts,
    deletes or replaces one character.
    """
    checkpoint_root(names.sparkSession)
    chosen = [row[0] for row in listed.orderBy(F.xxhash64("near_name"), "near_name").limit(landmarks).collect()]
    if not chosen:
        return names.select("name", F.lit("").alias("near_name"), F.lit(0).alias("distance")).where(F.lit(False))
    away = F.posexplode(_distances("near_name", chosen)).alias("landmark", "away")
    filed = (listed.select("near_name", away).groupBy("near_name").agg(F.min(F.struct("away", "landmark")).alias("place"))
             .select("near_name", "place.landmark", "place.away").checkpoint())
    open_names = names.withColumn("to_landmarks", _distances("name", chosen)).checkpoint()
    found, radius = [], 1
    while not open_names.isEmpty():
        # Within this radius lies what is filed at a distance that differs by no more.
        places = open_names.select("name", F.posexplode("to_landmarks").alias("landmark", "far")).select(
            "name", "landmark", F.explode(F.sequence(F.greatest(F.col("far") - radius, F.lit(0)), F.col("far") + radius)).alias("away"))
        near = places.join(filed, ["landmark", "away"]).withColumn("distance", F.levenshtein("name", "near_name", radius)).where("distance >= 0")
        least = near.groupBy("name").agg(F.min("distance").alias("distance"))
        near = near.select("name", "near_name", "distance").join(least, ["name", "distance"]).select("name", "near_name", "distance").checkpoint()
        found.append(near)
        open_names = open_names.join(near.select("name").distinct(), "name", "left_anti").checkpoint()
        radius *= 2
    return reduce(DataFrame.unionByName, found) if found else filed.select(F.lit("").alias("name"), "near_name", F.lit(0).alias("distance")).where(F.lit(False))


def _spelling() -> Column:
    """Genus and species as compared: capitals A-Z equal small letters."""
    return F.translate(F.concat_ws(" ", "genus", "species"), CAPITALS, SMALL)


def unlisted_name_suggestions(unlisted: DataFrame, traits: DataFrame) -> DataFrame:
    """The listed taxa closest in spelling to each taxon that the life-history list lacks.

    ``unlisted`` holds the deployments and taxa that aren't listed.  Unknown
    genera and unidentified species are no spelling errors and are left out.
    """
    taxa = (unlisted.where((F.col("genus") != UNKNOWN_NAME) & (F.col("species") != POOLED_SPECIES))
            .select("campaignid", "sample", *TAXON).distinct().groupBy(*TAXON).agg(F.count("*").alias("n_samples"))
            .withColumn("name", _spelling()))
    checkpoint_root(unlisted.sparkSession)
    taxa = taxa.checkpoint()
    candidates = traits.select(*[F.col(rank).alias(f"suggested_{rank}") for rank in TAXON], _spelling().alias("near_name")).distinct()
    near = nearest_names(taxa.select("name").distinct(), candidates.select("near_name").distinct())
    return (taxa.join(near, "name").join(candidates, "near_name")
            .select(*TAXON, "n_samples", *[f"suggested_{rank}" for rank in TAXON], "distance"))
