"""A written count synthesis in which whole campaigns are replaced at once.

Newly processed campaigns are merged through a campaign store: their rows are
written beside the current ones and shown to readers in one step, so campaigns
outside the batch are never touched and a merge that stops part way leaves the
synthesis as it was.  Running the same merge twice gives the same synthesis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.plans.uploads import COUNT_UPLOAD_COLUMNS
from quadrat.sources.campaign_store import read_store, replace_campaigns

COUNT_SYNTHESIS_SCHEMA = ("campaignid string, sample string, family string, genus string, "
                          "species string, count double, stage string, scientific string, "
                          "caab_code string")


def merge_campaigns(batch: DataFrame, path: str, campaigns: DataFrame | None = None) -> str:
    """Replace the batch's campaigns in the written synthesis; keep all other campaigns.

    ``campaigns`` (campaignid) names the processed campaigns, so that one which
    has no rows any more loses its old ones.  A new folder starts a synthesis.
    """
    return replace_campaigns(batch, path, campaigns)


def read_synthesis(spark: SparkSession, path: str) -> DataFrame:
    """The written synthesis with the upload's columns and types."""
    return read_store(spark, path, COUNT_SYNTHESIS_SCHEMA).select(*COUNT_UPLOAD_COLUMNS)


def campaign_year(campaignid: str = "campaignid"):
    """The year a campaign id starts with (``2024-04_...`` -> 2024)."""
    return F.expr(f"try_cast(substring({campaignid}, 1, 4) AS INT)")
