"""Write-and-reread checks of uploads and staged intermediates.

Uploads are written as header CSV with ``NA`` for missing values and read
back with the result's schema; staged intermediates are written as Parquet.
Rows are compared as multisets.  Each table is computed once: its row count
and a sum of its rows' hashes are taken while it is written and again while it
is read back, so no row is sorted, shuffled or kept for the comparison.  Only
tables whose sums differ are compared row by row, with ``exceptAll`` in both
directions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadrat.sources.exports import csv_header, read_csv_back, write_csv

ROUND_TRIP_SCHEMA = ("table_name string, rows_written bigint, rows_read bigint, header_ok boolean, "
                     "only_written bigint, only_read bigint")
STAGING_SCHEMA = "table_name string, rows_staged bigint, rows_reloaded bigint, only_staged bigint, only_reloaded bigint"


LOW_HALF = 0xFFFFFFFF
HASHES = ("_hash_low", "_hash_high")


def _hashed(df: DataFrame) -> DataFrame:
    """``df`` with each row's 64-bit hash, in halves whose sums can't overflow."""
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    null = sum((F.when(F.col(f"`{c}`").isNull(), F.lit(2 ** k).cast("long")).otherwise(F.lit(0).cast("long")) for k, c in enumerate(df.columns)), F.lit(0).cast("long"))
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], null)
    return df.withColumn(HASHES[0], row).withColumns({HASHES[0]: F.col(HASHES[0]).bitwiseAND(F.lit(LOW_HALF)), HASHES[1]: F.shiftrightunsigned(HASHES[0], 32)})


def _digest() -> list[Column]:
    """Aggregates of hashed rows that are equal for equal multisets."""
    return [F.count(F.lit(1)).alias("n"), *[F.sum(half).alias(half) for half in HASHES]]


def _write_and_compare(df: DataFrame, write: Callable[[DataFrame], object], read: Callable[[], DataFrame]) -> tuple[int, int, int, int]:
    """Rows written, rows read back, and how many rows only the one and only the other has."""
    seen = Observation()
    write(_hashed(df).observe(seen, *_digest()).drop(*HASHES))
    back = read()
    written, reread = seen.get, _hashed(back).agg(*_digest()).first().asDict()
    differences = (0, 0) if written == reread else (df.exceptAll(back).count(), back.exceptAll(df).count())
    return written["n"], reread["n"], *differences


def upload_round_trip(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row per upload: rows written and read, header check, multiset differences."""
    rows = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        written, reread, only_w, only_r = _write_and_compare(df, lambda out: write_csv(out, path), lambda: read_csv_back(spark, path, df.schema))
        rows.append((name, written, reread, csv_header(spark, path) == df.columns, only_w, only_r))
    return spark.createDataFrame(rows, ROUND_TRIP_SCHEMA)


def stage_and_reload(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Stage each table as Parquet, reload it, and report whether it came back unchanged."""
    rows = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        rows.append((name, *_write_and_compare(df, lambda out: out.write.mode("overwrite").parquet(path), lambda: spark.read.parquet(path))))
    return spark.createDataFrame(rows, STAGING_SCHEMA)
