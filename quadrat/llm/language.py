"""Language identification by cross-parsing against labelled text.

A suffix automaton of some labelled text per language holds all its substrings. A text is parsed
with each language's automaton into the longest phrases that occur there; the better a language
knows the text, the fewer phrases it needs. Each count is normalised by the phrases' expected
length, which grows with the logarithm of the labelled text, and the lowest wins.

All texts of a batch are cut into lanes that walk through the automata side by side in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage

#: Labelled texts drawn per language, and characters of them that its automaton is built on at most.
TEXTS, CHARACTERS = 150, 50_000
#: Texts that are shorter by this many characters are taken first, so that many fit.
_LENGTH_STEP = 1000
#: Characters that one lane parses; a phrase ends with its lane.
LANE = 256
_PAD, _SPACE, _FIRST = 0, 1, 2
#: Letters by frequency with a class of their own; rarer ones share those from the second number on.
_LETTERS, _OWN = 125, 96


@dataclass
class Languages:
    """Automata of several languages over character classes, in one table of transitions.

    An entry is the next state times the number of classes, or, where no phrase goes on, the
    complement of the state in which the next phrase begins.
    """

    names: list[str]
    classes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    norms: np.ndarray

    def codes(self, text: str) -> np.ndarray:
        """Character classes of a text: letters by class, all between them one space."""
        points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        codes = self.classes[points]
        return codes[(codes != _SPACE) | np.concatenate([[True], codes[:-1] != _SPACE])]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each language (column) needs for each text (row)."""
        coded = [self.codes(text) for text in texts]
        lanes = np.array([-(-len(c) // LANE) for c in coded])
        grid = np.full(int(lanes.sum()) * LANE, _PAD, np.int32)
        for codes, first in zip(coded, (np.cumsum(lanes) - lanes) * LANE, strict=True):
            grid[first : first + len(codes)] = codes
        steps = np.ascontiguousarray(grid.reshape(-1, LANE).T)
        state = np.repeat(self.roots[:, None], steps.shape[1], 1)
        counts = np.zeros(state.shape, np.int32)
        for step in steps:
            state = self.table[state + step]
            ended = state >> 31
            counts -= ended
            state ^= ended
        sums = np.concatenate([np.zeros((len(self.names), 1), int), np.cumsum(counts, 1)], 1)
        ends = np.cumsum(lanes)
        return (sums[:, ends] - sums[:, ends - lanes] + 1).T

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and confidence (0 to 1) of each text; ``und`` without a letter."""
        found: list[tuple[str, float]] = [("und", 0.0)] * len(texts)
        with_letters = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if not with_letters or not self.names:
            return found
        needed = self.phrases([texts[k] for k in with_letters]) * self.norms
        best = needed.argmin(1)
        least = needed[np.arange(len(best)), best]
        needed[np.arange(len(best)), best] = np.inf
        second = needed.min(1) if len(self.names) > 1 else np.full(len(best), np.inf)
        for k, language, score in zip(with_letters, best.tolist(), (1 - least / second).tolist(), strict=True):
            found[k] = self.names[language], score
        return found


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the least automaton that knows all substrings of ``codes``; state 0 is first."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at, last = last, new
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = links[at]
        if at < 0:
            continue
        after = moves[at][code]
        if lengths[after] != lengths[at] + 1:
            copy = len(moves)
            moves.append(dict(moves[after]))
            links.append(links[after])
            lengths.append(lengths[at] + 1)
            links[after] = copy
            while at >= 0 and moves[at].get(code) == after:
                moves[at][code] = copy
                at = links[at]
            after = copy
        links[new] = after
    return moves


def fit(samples: dict[str, list[str]]) -> Languages:
    """Build the automata from some texts of each language."""
    names = sorted(samples)
    letters = Counter(c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha())
    width = _FIRST + min(len(letters), _LETTERS) + 1
    classes = np.full(0x110000, _SPACE, np.uint8)
    unseen = np.fromiter((chr(c).isalpha() for c in range(0x30000)), bool, 0x30000)
    classes[:0x30000][unseen] = width - 1
    for rank, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))):
        classes[ord(letter)] = _FIRST + (rank if rank < _LETTERS else _OWN + rank % (_LETTERS - _OWN))
    model = Languages(names, classes, np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))
    tables, roots, norms, base = [], [], [], 0
    for name in names:
        codes = np.concatenate([model.codes(" " + text + " ") for text in samples[name]] or [np.zeros(0, np.uint8)]).tolist()
        moves = suffix_automaton(codes)
        restart = np.zeros(width, np.int32)
        for code, state in moves[0].items():
            restart[code] = state
        table = np.tile(~(base + restart * width), (len(moves), 1))
        for state, row in enumerate(moves):
            for code, after in row.items():
                table[state, code] = base + after * width
        table[:, _PAD] = base
        tables.append(table.astype(np.int32).ravel())
        roots.append(base)
        norms.append(np.log2(len(codes) + 2))
        base += table.size
    return Languages(names, classes, np.concatenate(tables) if tables else np.zeros(0, np.int32), np.array(roots, np.int32), np.array(norms))


def train(docs: DataFrame, usable: Column) -> Languages:
    """Learn the languages of ``docs`` (doc_id, text, lang) where ``usable``, a condition on doc_id, holds.

    A hash draws about TEXTS texts of each language. As many of them as CHARACTERS allows are
    learned from whole, shorter ones first, at least one; the order of rows doesn't matter.
    """
    labelled = columns(docs, doc_id="long", text="string", lang="string").where("lang IS NOT NULL AND text <> ''").where(usable)
    # One row per language; staged, so that its known size lets the texts stay where they are.
    shares = stage(labelled.groupBy("lang").agg((F.lit(1.2 * TEXTS) / F.count("*")).alias("share")), "languages")
    draw = F.pmod(F.xxhash64(F.lit("languages"), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.join(shares, "lang").select("lang", "text", "share", draw.alias("draw")).where("draw < share")
    order = Window.partitionBy("lang").orderBy(F.floor(F.length("text") / _LENGTH_STEP), "draw", "text")
    chosen = drawn.select("lang", "text", F.row_number().over(order).alias("rank"),
                          F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("characters"))
    samples: dict[str, set[str]] = {}
    for row in chosen.where((F.col("characters") <= CHARACTERS) | (F.col("rank") == 1)).toLocalIterator():
        samples.setdefault(row["lang"], set()).add(row["text"])
    return fit({language: sorted(texts) for language, texts in samples.items()})


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, lang_pred and score (double, 0 to 1) of every row of ``docs`` (doc_id, text)."""
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = zip(*sent.value.predict(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return map_batches(columns(docs, doc_id="long", text="string"), add, "doc_id long, lang_pred string, score double")
