"""From raw documents to packed training sequences, in five stages.

Quality rules, toxicity, near duplicates, benchmark leaks, packing. Each stage takes what its
predecessor kept, which ``run`` writes as Parquet to the session's shared folder and reads
again, so a lost executor never costs more than one stage.

    python corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quadrat.llm import queries
from quadrat.llm.common import stage
from quadrat.session import build_session

STAGES = [
    ("quality rules", queries.good_documents),
    ("toxicity", queries.civil_documents),
    ("near duplicates", queries.distinct_documents),
    ("benchmark leaks", queries.clean_documents),
    ("packing", queries.training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
