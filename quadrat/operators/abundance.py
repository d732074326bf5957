"""Peak abundance (MaxN) from frame annotations.

MaxN of a taxon in a deployment is the most individuals of it seen together
in one video frame.  The work is two aggregations: individuals per frame,
then the largest frame total per deployment and taxon.  Few annotations share
a frame, taxon and stage, so little would be gained by adding them up before
they are dealt out.  They are dealt by deployment, once, to as many tasks as
their number asks for: all later steps of a deployment (frame totals, MaxN,
the success gate, totals per taxon) find its rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import (FLAG_YES, SAMPLE_KEY, TAXON,
                                       parse_number, pool_species, strict_sum,
                                       with_clean_taxa)

FRAME_KEY = ("campaignid", "sample", "filename", "periodtime", "frame") + TAXON + ("stage",)
STAGE_KEY = SAMPLE_KEY + TAXON + ("stage",)
ADULT_STAGE = "AD"
# Annotations that one task should reduce.
ROWS_PER_TASK = 250_000


def successful_samples(samples: DataFrame, flag: str = "successful_count",
                       accept: Iterable[str] = (FLAG_YES,)) -> DataFrame:
    """Distinct (campaignid, sample) whose success flag is one of ``accept`` (exact text)."""
    return (samples.where(F.col(flag).isin(list(accept)) & F.col("sample").isNotNull())
            .select(*SAMPLE_KEY).distinct())


def by_deployment(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with those of each deployment in one task, in as many tasks as their number asks for."""
    return rows.repartition(rows.count() // rows_per_task + 1, *SAMPLE_KEY)


def frame_totals(points: DataFrame) -> DataFrame:
    """Individuals per frame, taxon and stage.

    ``number`` is read only when it is a plain decimal number; ``sp``-style
    species are pooled as ``spp`` first, so they add up within a frame.  One
    unreadable count voids the frame's total.  NULL keys group together.
    """
    rows = points.select(*[c for c in FRAME_KEY if c != "species"], pool_species("species").alias("species"),
                         parse_number("number").alias("number"))
    return (by_deployment(rows)
            .groupBy(*FRAME_KEY)
            .agg(strict_sum("number").alias("total"), F.count(F.lit(1)).alias("n_rows")))


def _gate(maxn: DataFrame, samples: DataFrame | None, accept: Iterable[str]) -> DataFrame:
    maxn = maxn.where(F.col("maxn") > 0)
    if samples is None:
        return maxn
    return maxn.join(successful_samples(samples, "successful_count", accept),
                     list(SAMPLE_KEY), "left_semi")


def maxn_by_stage(points: DataFrame, samples: DataFrame | None = None,
                  accept: Iterable[str] = (FLAG_YES,)) -> DataFrame:
    """MaxN per deployment, taxon and life stage, for count-successful deployments.

    Groups whose frame totals are all NULL vanish; only positive values are kept.
    Pass ``samples=None`` to skip the success gate.
    """
    maxn = (frame_totals(points)
            .groupBy(*STAGE_KEY)
            .agg(F.max("total").alias("maxn"))
            .where(F.col("maxn").isNotNull()))
    return _gate(maxn, samples, accept).select(*STAGE_KEY, "maxn")


def maxn_collapsed_stage(points: DataFrame, samples: DataFrame | None = None,
                         accept: Iterable[str] = (FLAG_YES,)) -> DataFrame:
    """MaxN per deployment and taxon with stages pooled after frame totals.

    This is the largest single-stage frame total (stage relabelled ``AD``),
    not the frame's sum over stages, as the archive's synthesis uploads count it.
    """
    maxn = (frame_totals(points)
            .groupBy(*SAMPLE_KEY, *TAXON)
            .agg(F.max("total").alias("maxn"))
            .where(F.col("maxn").isNotNull()))
    return (_gate(maxn, samples, accept)
            .select(*SAMPLE_KEY, *TAXON, F.lit(ADULT_STAGE).alias("stage"), "maxn"))


def collapse_stages(stage_maxn: DataFrame) -> DataFrame:
    """Stage-pooled MaxN from stage-level MaxN: the largest stage value per deployment and taxon.

    Equal to :func:`maxn_collapsed_stage` on the same annotations, since the
    largest frame total over all stages is the largest of the stages' maxima;
    reading the much smaller stage-level table avoids a second pass over the
    annotations when both are needed.
    """
    return (stage_maxn.groupBy(*SAMPLE_KEY, *TAXON).agg(F.max("maxn").alias("maxn"))
            .select(*SAMPLE_KEY, *TAXON, F.lit(ADULT_STAGE).alias("stage"), "maxn"))


def maxn_peak_frame(points: DataFrame) -> DataFrame:
    """The frame where each deployment's taxon and stage reached its MaxN.

    Ties go to the smallest filename, then periodtime, then frame, NULLs last.
    One aggregation after the frame totals picks the smallest
    ``(-total, tie-break keys)`` of each group; it is combined map-side like
    any other minimum, so no group is ever gathered into a single task.
    """
    totals = frame_totals(points).where(F.col("total").isNotNull())
    rank = F.struct((-F.col("total")).alias("neg_total"),
                    F.col("filename").isNull().alias("f0"), F.col("filename").alias("f"),
                    F.col("periodtime").isNull().alias("p0"), F.col("periodtime").alias("p"),
                    F.col("frame").isNull().alias("n0"), F.col("frame").alias("n"))
    best = totals.groupBy(*STAGE_KEY).agg(F.min(rank).alias("m"))
    return best.select(*STAGE_KEY, F.col("m.f").alias("filename"), F.col("m.p").alias("periodtime"),
                       F.col("m.n").alias("frame"), (-F.col("m.neg_total")).alias("maxn"))


def taxon_totals(stage_maxn: DataFrame) -> DataFrame:
    """Stage-level MaxN summed over stages per deployment and cleaned taxon.

    Names are cleaned first, so stage rows that the cleaning merges add up;
    ``n_stages`` counts the stage rows behind each total.
    """
    return (with_clean_taxa(stage_maxn)
            .groupBy(*SAMPLE_KEY, *TAXON)
            .agg(F.sum("maxn").alias("total_maxn"), F.count(F.lit(1)).alias("n_stages")))
