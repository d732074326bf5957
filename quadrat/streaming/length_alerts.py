"""Alerts on stereo measurements that break the quality limits, as they arrive.

A stateless Structured Streaming query: each arriving row is tested against
the RMS, range and precision limits and kept when it breaks at least one.
The Parquet file sink records committed files in its own log, so a restart
from the checkpoint neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.columns import TAXON, finite
from quadrat.operators.checks import PRECISION_LIMIT_PERCENT, RANGE_LIMIT_MM, RMS_LIMIT_MM

ALERT_COLUMNS = ("campaignid", "sample", *TAXON, "length_mm", "over_rms", "over_range",
                 "over_precision")


def with_limit_flags(lengths: DataFrame, rms: float = RMS_LIMIT_MM, range_mm: float = RANGE_LIMIT_MM,
                     precision: float = PRECISION_LIMIT_PERCENT) -> DataFrame:
    """Rows breaking at least one limit, with a flag per limit (NULL or NaN breaks nothing)."""
    length, prec = finite("length_mm"), finite("precision_mm")
    pct = F.try_divide(prec, length) * 100
    flags = {
        "over_rms": F.coalesce(finite("rms_mm") > rms, F.lit(False)),
        "over_range": F.coalesce(finite("range_mm") > range_mm, F.lit(False)),
        "over_precision": F.coalesce((pct > precision) | ((length == 0) & (prec > 0)), F.lit(False)),
    }
    return (lengths.withColumn("sample", F.coalesce("opcode", "sample")).withColumns(flags)
            .where(F.col("over_rms") | F.col("over_range") | F.col("over_precision"))
            .select(*ALERT_COLUMNS))


def run_length_alerts(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
                      max_files_per_trigger: int = 1000,
                      source_options: dict[str, str] | None = None):
    """Alert on everything available under ``source`` and stop; resumable from ``checkpoint``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .options(**(source_options or {})).parquet(source))
    query = (with_limit_flags(stream).writeStream.format("parquet").outputMode("append")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Alerts committed by the sink so far."""
    return spark.read.parquet(output)
