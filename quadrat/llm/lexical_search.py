"""Ranked lexical search of a whole corpus for many queries at once, sharing their common parts.

A document's score for a query is a sum over the query's terms, so queries that have terms in
common have partial sums in common. These shared term sets are mined first; each one's sum is
worked out once for a document and used by every query above it, along a graph in which queries
and larger sets are sums of smaller ones. All figures are integers, so the order of adding
doesn't matter and results equal those of scoring each query alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage

#: Terms are runs of these bytes: ASCII digits and letters, and all of UTF-8 beyond ASCII. A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of the queries that one pass over the corpus answers; more take further passes, so neither driver nor tasks hold more.
TERMS_PER_PASS = 50_000
#: Entries of one score table (score rows x documents).
_TABLE_ENTRIES = 2_000_000


def terms(text: str | bytes | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_TERM_BYTES).split()


class SharedSums:
    """How to add up term scores for all queries with few additions.

    Rows 0 to ``n_terms - 1`` of a score table belong to the terms. Each of ``levels`` adds rows
    that are sums of two earlier ones, each used by at least two queries; ``parts`` names the rows
    whose sum is a query's score.
    """

    def __init__(self, queries: list[np.ndarray], n_terms: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows = n_terms
        uses = np.zeros((len(queries), n_terms), bool)
        for number, query in enumerate(queries):
            uses[number, query] = True
        nodes = np.arange(n_terms)
        done = [[] for _ in queries]
        while True:
            shared = uses.sum(0) > 1
            # A row that one query alone uses can't be shared any more.
            for query, node in zip(*np.nonzero(uses[:, ~shared])):
                done[query].append(nodes[~shared][node])
            uses, nodes = uses[:, shared], nodes[shared]
            pairs = self._pairs(uses)
            if not len(pairs):
                break
            left, right = pairs.T
            both = uses[:, left] & uses[:, right]
            uses[:, left] &= ~both
            uses[:, right] &= ~both
            self.levels.append((nodes[left], nodes[right]))
            uses, nodes = np.hstack([uses, both]), np.append(nodes, self.rows + np.arange(len(pairs)))
            self.rows += len(pairs)
        for query, node in zip(*np.nonzero(uses)):
            done[query].append(nodes[node])
        self.parts = [np.array(part, int) for part in done]

    @staticmethod
    def _pairs(uses: np.ndarray) -> np.ndarray:
        """Pairs of rows that occur together in two or more queries, each the other's most frequent companion."""
        if not uses.shape[1]:
            return np.zeros((0, 2), int)
        together = uses.astype(np.float32).T @ uses.astype(np.float32)
        np.fill_diagonal(together, 0)
        best, row = together.argmax(1), np.arange(len(together))
        return np.stack([row, best], 1)[(together[row, best] > 1) & (best[best] == row) & (row < best)]

    @property
    def additions(self) -> int:
        return sum(len(left) for left, _ in self.levels) + sum(max(len(part) - 1, 0) for part in self.parts)

    def add_up(self, scores: np.ndarray) -> np.ndarray:
        """One row per query from a table of ``rows`` rows whose first hold each term's scores."""
        low = self.rows - sum(len(left) for left, _ in self.levels)
        for left, right in self.levels:
            np.add(scores[left], scores[right], out=scores[low : low + len(left)])
            low += len(left)
        return np.array([scores[part].sum(0) for part in self.parts]).reshape(-1, scores.shape[1])


def search(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Scores are of the BM25 family in whole numbers: a rare term counts more, a repeated one ever
    less, and long documents are held back. Returns item_id, rank (from 1), doc_id and score, for
    documents that score above 0; equal scores go by ascending doc_id, null ids last. A null or
    empty text, of a document or a query, has no terms and finds nothing; repeated rows count
    as documents or queries of their own; an empty table gives an empty result. Other columns are ignored.
    """
    found, block, size = [], [], 0
    for row in columns(queries, item_id="long", text="string").toLocalIterator():
        query = set(terms(row["text"]))
        if block and size + len(query) > TERMS_PER_PASS:
            found.append(_search(docs, block, best))
            block, size = [], 0
        block.append((row["item_id"], query))
        size += len(query)
    return reduce(DataFrame.unionByName, [*found, _search(docs, block, best)])


def _search(docs: DataFrame, queries: list[tuple[int, set[bytes]]], best: int) -> DataFrame:
    number = {term: k for k, term in enumerate(sorted({term for _, query in queries for term in query}))}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's length, and how often it holds each term of the queries."""
        for batch in slices(batches):
            lengths, hits, counts = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms(text)
                held = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                held, times = np.unique(held[held >= 0], return_counts=True)
                lengths.append(len(words))
                hits.append(held.tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(lengths, pa.int64()),
                                              "terms": pa.array(hits, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(number), np.int64)
        for batch in slices(batches):
            seen += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(seen), "n": seen[seen > 0]})

    held = map_batches(columns(docs, doc_id="long", text="string"), find, "doc_id long, n long, terms binary, counts binary")
    held = stage(held.where("n > 0"), "query-terms")
    n_docs, n_words = held.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for term, n in map_batches(held.select("terms"), frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    item_ids = pa.array([item_id for item_id, _ in queries], pa.int64())
    plan = SharedSums([np.array([number[term] for term in query], int) for _, query in queries], len(number))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each query among those of one task."""
        top = _Top(len(queries), best)
        for batch in slices(batches, max(1, min(256, _TABLE_ENTRIES // max(plan.rows, 1)))):
            sizes = np.array([len(x) // 4 for x in batch["terms"].to_pylist()])
            doc = np.repeat(np.arange(batch.num_rows), sizes)
            term = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32)
            times = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int32).astype(np.int64)
            brevity = 10 + 90 * batch["n"].to_numpy() * n_docs // n_words
            table = np.zeros((plan.rows, batch.num_rows), np.int64)
            table[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * brevity[doc]))
            top.offer(plan.add_up(table), batch["doc_id"])
        query, doc_id, scores = top.take()
        yield pa.RecordBatch.from_pydict({"query": query, "item_id": item_ids.take(pa.array(query)), "doc_id": doc_id, "score": scores})

    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    # At most ``best`` rows per query and task arrive here.
    return (map_batches(held, score, "query long, item_id long, doc_id long, score long").withColumn("rank", ranked)
            .where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))


class _Top:
    """The best documents so far of every query."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.least = np.ones(queries, np.int64)
        self.query, self.doc, self.nameless, self.score = (np.zeros(0, kind) for kind in (int, np.int64, bool, np.int64))

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Take in a block of documents: one row of ``scores`` per query, one column per document."""
        query, column = np.nonzero(scores >= self.least[:, None])
        nameless = doc_ids.is_null().to_numpy(zero_copy_only=False)
        query, doc = np.append(self.query, query), np.append(self.doc, doc_ids.fill_null(0).to_numpy()[column])
        nameless, score = np.append(self.nameless, nameless[column]), np.append(self.score, scores[query[len(self.query):], column])
        order = np.lexsort((doc, nameless, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(self.least)))
        place = np.arange(len(order)) - starts[query[order]]
        kept = order[place < self.best]
        self.query, self.doc, self.nameless, self.score = query[kept], doc[kept], nameless[kept], score[kept]
        last = order[place == self.best - 1]
        self.least[query[last]] = score[last]

    def take(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        return self.query, pa.array(self.doc, mask=self.nameless), self.score
