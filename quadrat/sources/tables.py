"""Typed survey tables stored as Parquet, one dataset per table name.

``SurveyTables`` opens each table lazily from a root folder.  Reading goes
through ``spark.read.parquet`` so filters and column selections reach the
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Growing fact and dimension tables of a survey synthesis.
FACT_TABLES = ("survey_samples", "frame_points", "stereo_lengths", "video_periods",
               "seabed_points", "legacy_samples", "legacy_maxn", "legacy_patches", "legacy_exclusions")
# Fixed-size lookups.
LOOKUP_TABLES = ("taxa_traits", "taxon_synonyms", "label_scheme", "benthic_classes",
                 "region_edges")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class SurveyTables:
    """Lazy accessor for the survey tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FACT_TABLES + LOOKUP_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def stream_source(root: str, name: str) -> tuple[str, dict[str, str]]:
    """Folder and options for reading table ``name`` with Structured Streaming.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one local file is streamed from its parent folder with a
    file-name filter, since the file source watches folders.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local), {"pathGlobFilter": os.path.basename(local)}
    return path, {}
