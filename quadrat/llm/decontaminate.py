"""Training documents that hold benchmark items, found by greedy string tiling.

Documents and items that share a seed (a run of ``least`` words) are aligned by greedy tiling:
the longest match between words not yet covered is marked first, then the next, until none of
``least`` words is left; matches are found by running Karp-Rabin hashes. As tiles may lie in any
order, an item whose passages were reordered is caught as well. A document leaks an item if
tiles cover enough of the item's words. Items shorter than a seed are sought as a whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices

#: Words of benchmark items that are sent to the workers at once; more take further passes.
BLOCK_WORDS = 5_000_000

#: Scripts written without spaces (Thai to Lao, Burmese, Khmer, Japanese, Chinese): each character is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int64())])
_BASE, _OUTSIDE = np.uint64(0x9E3779B97F4A7C15), -1


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` words, modulo 2**64."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    values, hashes = (words + 2).astype(np.uint64), np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * _BASE + values[k : k + count]
    return hashes


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length) of two word sequences, longest first.

    Negative words match nothing. Of equally long matches the first in the item, then in the
    text, is taken.
    """
    free_item, free_text, found = item.copy(), text.copy(), []
    while True:
        starts = defaultdict(list)
        for at, h in enumerate(_window_hashes(free_text, least).tolist()):
            if free_text[at] >= 0:
                starts[h].append(at)
        matches = []
        for a, h in enumerate(_window_hashes(free_item, least).tolist()):
            for b in starts.get(h, ()) if free_item[a] >= 0 else ():
                if a and b and free_item[a - 1] >= 0 and free_item[a - 1] == free_text[b - 1]:
                    continue  # part of a match that starts earlier
                room = min(len(item) - a, len(text) - b)
                differ = (free_item[a : a + room] != free_text[b : b + room]) | (free_item[a : a + room] < 0)
                length = int(differ.argmax()) if differ.any() else room
                if length >= least:
                    matches.append((-length, a, b))
        if not matches:
            return found
        # Mark the longest; shorter ones that stay whole hold as well, the rest are sought anew.
        longest = 0
        for length, a, b in sorted(matches):
            if longest and -length < longest:
                break
            longest = -length
            if (free_item[a : a + longest] >= 0).all() and (free_text[b : b + longest] >= 0).all():
                found.append((a, b, longest))
                free_item[a : a + longest] = free_text[b : b + longest] = _OUTSIDE


class _Items:
    """A block of benchmark items with its vocabulary and the items of each seed."""

    def __init__(self, rows: list[tuple[int, list[str]]], least: int):
        self.least, self.ids = least, [item_id for item_id, _ in rows]
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary
        self.words = [np.array([number.setdefault(w, len(number)) for w in words], np.int64) for _, words in rows]
        # Seeds by their number of words: ``least``, or all words of a shorter item.
        self.seeds: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for at, words in enumerate(self.words):
            size = min(least, len(words))
            for seed in _window_hashes(words, size).tolist():
                self.seeds[size][seed].add(at)
        self.seeds = {size: dict(seeds) for size, seeds in self.seeds.items()}  # as a broadcast can hold it
        self.sorted = {size: np.array(sorted(seeds), np.uint64) for size, seeds in self.seeds.items()}

    def covered(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """Each item that shares a seed with the text: its id, covered share and tile count."""
        get = self.vocabulary.get
        words = np.array([get(w, _OUTSIDE) for w in _WORD.findall((text or "").lower())], np.int64)
        for size in self.seeds:
            places = self._places(words, size)
            if size == self.least:
                yield from self._tiled(words, places)
                continue
            for item, starts in places.items():
                if any((words[at : at + size] == self.words[item]).all() for at in starts):
                    yield self.ids[item], 1.0, 1

    def _places(self, words: np.ndarray, size: int) -> dict[int, list[int]]:
        """Where in the text seeds of ``size`` words of each item start."""
        hashes, known = _window_hashes(words, size), self.sorted[size]
        places = defaultdict(list)
        for hit in np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes).tolist():
            for item in self.seeds[size][int(hashes[hit])]:
                places[item].append(hit)
        return places

    def _tiled(self, words: np.ndarray, places: dict[int, list[int]]) -> Iterator[tuple[int, float, int]]:
        for item, starts in places.items():
            # Words outside the shared seeds can't lie in a tile.
            inside = np.zeros(len(words) + 1, bool)
            for k in range(self.least):
                inside[np.array(starts) + k] = True
            edges = inside[:-1] | np.concatenate([[False], inside[:-2]])
            near = np.where(inside[:-1], words, _OUTSIDE)[edges]
            found = tiles(self.words[item], near, self.least)
            if found:
                yield self.ids[item], sum(t[2] for t in found) / len(self.words[item]), len(found)


def _blocks(benchmark: DataFrame, least: int) -> Iterator[_Items]:
    """The benchmark in blocks of bounded size, in order of item_id."""
    rows, size = [], 0
    for row in columns(benchmark, item_id="long", text="string").distinct().orderBy("item_id", "text").toLocalIterator():
        words = _WORD.findall((row["text"] or "").lower())
        if not words:
            continue
        rows.append((row["item_id"], words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield _Items(rows, least)
            rows, size = [], 0
    if rows:
        yield _Items(rows, least)


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """The benchmark items (item_id, text) that documents (doc_id, text) hold.

    Returns doc_id, item_id, coverage (share of the item's words in tiles of ``least`` words or
    more) and tiles (their number) where the coverage is reached. An item of fewer words is held
    where all of them follow each other, so one of a single common word is held by most texts.
    Case and punctuation don't count, and in scripts without spaces each character is a word.
    Null and empty texts and items match nothing; repeated rows give repeated results.
    """
    schema = "doc_id long, item_id long, coverage double, tiles long"
    texts = columns(docs, doc_id="long", text="string")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, least):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                        for hit in sent.value.covered(text) if hit[1] >= coverage]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, row)) for row in rows], schema=_FOUND)

        found = found.unionByName(map_batches(texts, search, schema))
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` (with a column text) that hold no item of ``benchmark``, as :func:`leaks` finds them.

    Null and empty texts hold none and stay, as do repeated rows and all columns.
    """
    for block in _blocks(benchmark, least):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield batch.filter(pa.array([all(hit[1] < coverage for hit in sent.value.covered(text)) for text in batch["text"].to_pylist()], pa.bool_()))

        docs = map_batches(docs, clean, docs.schema)
    return docs
