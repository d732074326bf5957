"""Quality rules with limits that adapt to each language and source.

Fixed base rules reject texts that are too short or mostly repeat themselves. The other limits
come from the corpus: mergeable quantile sketches of three ratios per (lang, source) give each
group's median and lower spread, and a text far above its group's median is rejected. The fewer
texts a group has, the more its limits lean on those of its language, and these on those of the
whole corpus, without a size at which they jump. As only the lower half of a distribution sets its limit, up to half of a group may be junk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrat.llm.common import columns, map_batches, slices, stage

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_same_words")
#: Ratio per word of each text: (metric, least distance above the group's median that rejects).
RATIOS = {"symbols": ("n_symbols", 0.25), "same": ("n_same_words", 0.25), "length": ("word_chars", 3.0)}
#: Multiple of the distance from the 5th percentile to the median that rejects.
SPREADS = 8
#: Texts of a group at which its own limits weigh as much as those of its language.
EVEN_TEXTS = 50

_WINDOW = 5
_SYMBOLS, _SPACES = "#*$%&|<>", " \t\n\v\f\r"


def text_metrics(text: str | None) -> tuple[int, ...]:
    """The values of METRICS for one text; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # of bytes: at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), _repeat_words(words), sum(map(bytes.__eq__, words, words[1:])))


def _repeat_words(words: list[bytes]) -> int:
    """Words covered by five-word windows that occur twice or more."""
    windows = list(zip(*(words[k:] for k in range(_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(_WINDOW):
        covered[k : k + len(windows)] |= repeated
    return int(covered.sum())


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of METRICS (long) added, computed from its column ``text``.

    A column of the input that bears the name of a metric is replaced.
    """
    kept = docs.select(*[docs[f"`{f.name}`"] for f in docs.schema if f.name not in METRICS])
    schema = reduce(lambda s, name: s.add(name, "long"), METRICS, StructType(list(kept.schema)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = zip(*map(text_metrics, batch["text"].to_pylist()))
            values = [pa.array(column, pa.int64()) for column in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], names=[*batch.schema.names, *METRICS])

    return map_batches(kept, add, schema)


def limits(measured: DataFrame) -> DataFrame:
    """The highest accepted ratios per (lang, source): columns ``max_<ratio>``."""
    ratios = measured.select("lang", "source", *[_ratio(name).alias(name) for name in RATIOS]).where("symbols IS NOT NULL")
    sketches = ratios.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS])

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS])

    corpus = merged().select(*map(_limit, RATIOS)).first()
    language = merged("lang").select(F.col("lang").alias("of"), *[_leaning(name, F.lit(corpus[name]).cast("double")).alias(f"of_{name}") for name in RATIOS])
    joined = sketches.join(language, sketches["lang"].eqNullSafe(language["of"]))
    # Staged, so that its known size lets the texts stay where they are when they meet their limits.
    return stage(joined.select("lang", "source", *[_leaning(name, F.col(f"of_{name}")).alias(f"max_{name}") for name in RATIOS]), "limits")


def _ratio(name: str) -> Column:
    return F.try_divide(F.col(RATIOS[name][0]).cast("double"), F.col("n_words"))


def _limit(name: str) -> Column:
    """The limit that a row's sketch of a ratio gives; null without texts."""
    low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.05, 0.5))
    return F.when(F.col("n") > 0, middle + F.greatest(SPREADS * (middle - low), F.lit(RATIOS[name][1]))).alias(name)


def _leaning(name: str, wider: Column) -> Column:
    """A row's own limit and that of the wider group, weighed by the square of the row's number of texts."""
    weight = F.pow("n", F.lit(2)) / (F.pow("n", F.lit(2)) + EVEN_TEXTS**2)
    return weight * _limit(name) + (1 - weight) * wider


def judge(measured: DataFrame, accepted: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` (both boolean, never null)."""
    accepted = accepted.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[f"max_{name}" for name in RATIOS])
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = reduce(Column.__and__, (_ratio(name) <= F.col(f"max_{name}") for name in RATIOS))
    same = measured["lang"].eqNullSafe(F.col("_lang")) & measured["source"].eqNullSafe(F.col("_source"))
    return (measured.join(accepted, same, "left").withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("_lang", "_source", *[f"max_{name}" for name in RATIOS]))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any others) that pass every rule.

    A null or empty text has no words and goes; a null lang or source is a group of its own.
    """
    accepted = limits(measure(columns(docs, text="string", lang="string", source="string")))
    # Numbered, the other columns can't clash with those of the rules.
    numbered = docs.toDF(*[name if name in ("text", "lang", "source") else f"_{k}" for k, name in enumerate(docs.columns)])
    return judge(measure(numbered), accepted).where("kept").select(*numbered.columns).toDF(*docs.columns)
