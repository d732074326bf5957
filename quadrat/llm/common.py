"""Helpers shared by the text operators: staging, slicing Arrow batches, column selection."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import quadrat
from quadrat.session import run_folder

#: Rows of one Arrow slice handled at once in a Python worker.
SLICE_ROWS = 256


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage, so that later stages neither recompute the rows nor depend on executors
    that may be lost.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package on the workers, wherever they run."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def _ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors once per application."""
    context, name = spark.sparkContext, "quadrat-modules.zip"
    if any(os.path.basename(path) == name for path in context.listFiles):
        return
    root = Path(quadrat.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="quadrat-modules-"), name)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as file:
        for module in sorted(root.rglob("*.py")):
            file.write(module, module.relative_to(root.parent))
    context.addPyFile(archive)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that a worker holds few whole texts at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def columns(df: DataFrame, **types: str) -> DataFrame:
    """Only the named columns, cast to the given types; a column that is absent is null.

    Keeps extra columns, whatever their names, away from an operator's own.
    """
    present = {field.name for field in df.schema}
    return df.select(*[
        (df[f"`{name}`"] if name in present else F.lit(None)).cast(kind).alias(name)
        for name, kind in types.items()
    ])


def id_range(df: DataFrame, column: str, parts: int) -> Column:
    """The number of each row's range of ``column``, from 0; ``parts`` ranges hold about equally many rows, nulls the first."""
    bounds = df.approxQuantile(column, [k / parts for k in range(1, parts)], 0.1 / parts)
    return F.aggregate(F.array(*map(F.lit, bounds)).cast("array<double>"), F.lit(0),
                       lambda n, bound: n + (F.coalesce(column, F.lit(-(1 << 63))) > bound).cast("int"))
