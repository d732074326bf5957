"""Near-duplicate documents by SimHash, compared exactly in tiles.

Each distinct fingerprint is compared with others as 64-bit words: exclusive-or, then a count
of the set bits. Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` blocks of bits, so only fingerprints that share a block meet. Those of one block
value are sorted by population count into tiles, and a pair of tiles whose population counts
differ by more than the radius is skipped, as no pair in it can be near enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage
from quadrat.llm.graph import components

#: Fingerprints that are gathered into one tile of a block value; those compared at once.
TILE, _PART = 4096, 512
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[low : low + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``print`` (signed 64-bit) of every row of ``docs`` (doc_id, text)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "print": pa.array(found, pa.int64())})

    return map_batches(columns(docs, doc_id="long", text="string"), add, "doc_id long, print long")


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles that lie within ``radius`` bits of each other.

    Not every near pair is returned, but each is connected through the returned ones.
    """
    values = np.unique(np.concatenate([left, right]))
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    counts, root = np.bitwise_count(values).astype(int), np.arange(len(values))
    for a in range(0, len(values), _PART):
        for b in range(a, len(values), _PART):
            if counts[b] - counts[min(a + _PART, len(values)) - 1] > radius:
                break
            near = np.bitwise_count(values[a : a + _PART, None] ^ values[None, b : b + _PART]) <= radius
            i, j = np.nonzero(near)
            _join(root, i[i + a < j + b] + a, j[i + a < j + b] + b)
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each pair (i, j) in ``root``, which holds every item's least member."""
    while len(i):
        a, b = root[i], root[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        i, j = low[low != high], high[low != high]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints.print`` within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    blocks = [F.struct(F.lit(n).alias("block"), F.shiftrightunsigned("print", low).bitwiseAND((1 << (high - low)) - 1).alias("value"))
              for n, (low, high) in enumerate(zip(edges, edges[1:]))]
    keyed = prints.select("print", F.explode(F.array(*blocks)).alias("key")).select("print", "key.*")
    # Block values of a single fingerprint, nearly all of them, end here.
    shared = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
    # A large group is dealt to tiles by population count and hash; a small one is one tile.
    parts = F.ceil(F.col("n") / TILE).cast("int")
    large = parts > 1
    tiles = keyed.join(shared, ["block", "value"]).select(
        "block", "value", "print", parts.alias("parts"),
        F.when(large, F.bit_count("print")).otherwise(0).cast("int").alias("bits"),
        F.when(large, F.pmod(F.xxhash64("print"), parts)).otherwise(0).cast("int").alias("part"))
    tiles = stage(tiles.groupBy("block", "value", "parts", "bits", "part").agg(F.collect_list("print").alias("prints")), "tiles")

    # Each tile meets itself, and those of its block value up to ``radius`` set bits above.
    here, there = F.struct("bits", "part"), F.col("other")
    others = F.expr(f"flatten(transform(sequence(0, {radius}), d -> transform(sequence(0, parts - 1), p -> named_struct('bits', bits + d, 'part', CAST(p AS INT)))))")
    many = tiles.where("parts > 1")
    left = many.select("block", "value", here.alias("tile"), "prints", F.explode(others).alias("other")).where(there >= F.col("tile"))
    right = many.select("block", "value", here.alias("other"), F.col("prints").alias("others"))
    pairs = left.join(right, ["block", "value", "other"]).select("prints", "others")
    pairs = pairs.union(tiles.where("parts = 1").select("prints", F.array().cast("array<long>").alias("others")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [tile_links(*(np.array(t, np.int64).view(np.uint64) for t in pair), radius)
                     for pair in zip(batch["prints"].to_pylist(), batch["others"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({c: np.concatenate([f[k] for f in found]).view(np.int64) for k, c in enumerate("ab")})

    return map_batches(pairs, link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits) and component_id: the least doc_id that can be
    reached over fingerprints at most ``radius`` bits apart, the row's own included. Texts
    without words share the fingerprint zero. A row with a null doc_id takes part and may have
    a null component_id if its whole group has none; repeated rows fall into one group.
    """
    rows = stage(fingerprints(docs, shingle), "fingerprints")
    prints = stage(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct")
    found = components(near_links(prints, radius))
    rooted = prints.join(found, prints["print"] == found["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stage(rooted.join(lowest, "root").select("print", "component_id"), "groups")
    return rows.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least doc_id.

    Of rows that repeat a kept doc_id one stays; rows without a doc_id can't be told apart by
    it, and stay.
    """
    groups = stage(near_duplicates(docs, shingle, radius).select("doc_id", "component_id"), "near-duplicates")
    # The documents that go are fewer than those that stay, so their ids are the lighter ones to join.
    gone = stage(groups.where("doc_id <> component_id").distinct(), "gone")
    repeated = stage(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1"), "repeated")
    kept = docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    again = docs["doc_id"] == repeated["doc_id"]
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))
