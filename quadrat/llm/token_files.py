"""Corpora as files of token ids: frequent ids take one byte, rarer ones up to four.

Ids are replaced by their rank by frequency, and each rank is written in as few whole bytes as
it needs. The byte counts (two bits each) stand apart in control bytes, so a reader turns a
whole control stream into lengths with one table lookup and gathers the data bytes by position.

A corpus folder holds ``ranks`` (rank, id); ``documents``: one row per document in ascending
doc_id order with its control and data bytes, the part it lies in and the ids before it there;
and ``parts`` (part, earlier): the ids before each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.llm.common import columns, id_range, map_batches, slices, stage
from quadrat.llm.token_ids import token_ids

#: Byte counts of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def compress(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def decompress(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind a control and a data stream."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts, source = ends - lengths, np.frombuffer(data, np.uint8)
    values = source[starts].astype(np.uint32) if count else np.zeros(0, np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= source[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def write_corpus(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that id alone. Documents with a
    null id come first; rows that share an id stand side by side.
    """
    end, names = np.array([end_id], "<u4").tobytes(), ["doc_id", "ids", "counts"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's ids, and in a last row how often this worker saw each id."""
        encoder, seen = token_ids(tokenizer_path), np.zeros(0, np.int64)
        for batch in slices(batches):
            ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            seen = _add(seen, np.bincount(np.frombuffer(b"".join(ids), "<u4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names=names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([seen.tobytes()], pa.binary())], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in slices(batches, 16):
            for counts in batch["counts"].to_pylist():
                seen = _add(seen, np.frombuffer(counts, np.int64))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"id": used.astype(np.int64), "n": seen[used]})

    tokens = stage(map_batches(columns(docs, doc_id="long", text="string"), tokenise, "doc_id long, ids binary, counts binary"), "token-ids")
    # One row per vocabulary entry, so the ranking's single task and the list below are small.
    by_use = Window.orderBy(F.desc("n"), "id")
    counts = map_batches(tokens.select("counts").where("counts IS NOT NULL"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.select((F.row_number().over(by_use) - 1).alias("rank"), "id").write.parquet(f"{folder}/ranks")
    ids = _ranked_ids(docs.sparkSession, folder)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [np.frombuffer(x, "<u4") for x in batch["ids"].to_pylist()]
            control, data = zip(*(compress(rank_of[x]) for x in ids))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()),
                "control": pa.array(control, pa.binary()), "data": pa.array(data, pa.binary())})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            counts = batch["n_tokens"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(counts), pa.int32()), pa.array(before + np.cumsum(counts) - counts), *batch.columns],
                names=["part", "before", *batch.schema.names])
            before += int(counts.sum())

    # Ranges of doc_id of about equal size, one for each part.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = id_range(tokens.where("ids IS NOT NULL"), "doc_id", parts)
    columns_written = "n_tokens long, control binary, data binary"
    small = map_batches(tokens.where("ids IS NOT NULL").select("doc_id", "ids"), shrink, f"doc_id long, {columns_written}")
    ordered = small.repartitionById(parts, part).sortWithinPartitions("doc_id")
    map_batches(ordered, place, f"part int, before long, doc_id long, {columns_written}").write.parquet(f"{folder}/documents")
    # One row per part.
    parts = docs.sparkSession.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier")).write.parquet(f"{folder}/parts")


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two counts of ids, one of which may know fewer ids."""
    total = np.zeros(max(len(a), len(b)), np.int64)
    total[: len(a)] += a
    total[: len(b)] += b
    return total


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a written corpus: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    ids = _ranked_ids(spark, folder)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            streams = zip(batch["control"].to_pylist(), batch["data"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)
            found = [ids[decompress(*s)].tobytes() for s in streams]
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("part", "before", "doc_id", "n_tokens")} | {"ids": pa.array(found, pa.binary())})

    written = spark.read.parquet(f"{folder}/documents")
    return (map_batches(written, expand, "part int, before long, doc_id long, n_tokens long, ids binary")
            .join(spark.read.parquet(f"{folder}/parts"), "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _ranked_ids(spark: SparkSession, folder: str) -> np.ndarray:
    """Ids by rank; as many as the vocabulary has entries at most."""
    rows = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    return np.array([row["id"] for row in rows], "<u4")
