"""Toxic texts by a weighted finite-state grammar of clauses.

Three steps follow each other as transducers. The first turns each word into the symbol of its
class: insult, threat, target, negation, reported speech, clause end or other. The second reads
a clause's symbols and finds patterns: an insult aimed at a target, a negated one, one in
reported speech, a plain one, an announced threat against a target. The third weighs the patterns of all
clauses into a score from 0 to 1.

Insults differ by language and time, so they are learned from labelled texts, as whole words
and as word beginnings that stand for all their endings; so are the weights. The small classes
of function words and the verbs of threats are fixed. A threat counts by itself where the
labelled texts hold too few to learn its weight from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrat.llm.common import columns, map_batches, slices

#: Labelled texts at most that the lexicon and the weights are fitted on.
SAMPLE = 20_000

#: Word classes of the grammar in English, German, French and Spanish.
TARGETS = "you your yours he she him her they them these those du dich dir ihr euch sie er tu te toi vous il elle ils elles usted ustedes él ella ellos ellas ti"
#: Targets that stand before the verb.
OBJECTS = "dich dir euch sie ihn ihm te vous os"
NEGATIONS = "not no never nobody isn aren wasn don won wouldn couldn didn nicht kein keine keinen nie niemals pas jamais aucun aucune nunca jamás ningún ninguna"
REPORTS = "said says say wrote called quoted claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó"
#: Who or what announces a deed: the speaker or a verb of the future. "Killed him" or "can kill you" alone is no threat.
SPEAKERS = "i we will ll gonna going ich wir werde werden wird je nous vais va vont allons yo nosotros voy vamos van"
THREATS = """kill killing hurt hurting beat beating shoot shooting stab stabbing destroy destroying murder
umbringen umzubringen töten töte tötet schlagen schlage verletzen verletze erschießen erschieße erstechen ersteche zerstören zerstöre
tuer tue tuons frapper frappe frappons détruire détruis détruisons matar golpear destruir"""
#: Verbs whose form names the speaker, and those that end in their target.
ANNOUNCED = "tuerai tuerons frapperai frapperons détruirai détruirons mato mataré mataremos golpeo golpearé golpearemos destruyo destruiré destruiremos"
AIMED = " ".join(verb + target for verb in ("matar", "golpear", "destruir") for target in ("te", "os", "lo", "la", "los", "las", "le", "les"))

_TOKEN = re.compile(r"\w+|[.!?;:\n\"“”«»]")
_SYMBOLS = {w: s for s, words in (
    ("Y", TARGETS), ("O", OBJECTS), ("N", NEGATIONS), ("R", REPORTS), ("S", SPEAKERS), ("T", THREATS), ("F", ANNOUNCED), ("K", AIMED),
    ("B", "bring bringe bringen"), ("U", "um"), ("V", "vor")) for w in words.split()}
_SYMBOLS |= dict.fromkeys(".!?;:\n", "|") | dict.fromkeys("\"“”«»", "R")
#: Patterns over a clause's symbols, the first that fits an insult or threat counts.
_PATTERNS = re.compile(
    r"(?P<reported>R[^|IR]{0,6}I)|(?P<negated>N[^|IN]{0,2}I)|(?P<aimed>[YO][^|IYONR]{0,3}I|I[^|IYONR]{0,3}[YO])|(?P<plain>I)"
    # I will kill you; ich werde dich töten, je vais te tuer; te voy a matar; te mataré; voy a matarte; ich bringe dich um.
    r"|N(?:[^|IN]{0,3}[FK]|O[^|IN]{0,3}T)"  # a negated threat counts as nothing
    r"|(?P<threat>(?:S[^|TFKNI]{0,5}T[^|TFKNYOI]{0,4}[YO]|S[^|TFKNI]{0,3}O[^|TFKNI]{0,4}T|O[^|TFKNI]{0,2}S[^|TFKNI]{0,4}T|O[^|TFKNI]{0,1}F|F[^|TFKNYOI]{0,2}[YO]"
    r"|S[^|TFKNI]{0,4}K|S[^|BNI]{0,2}B[^|NI]{0,2}[YO][^|NI]{0,3}U|O[^|BNI]{0,2}B[^|NI]{0,2}S[^|NI]{0,3}U)(?![^|]{0,2}[NV]))")
PATTERNS = tuple(_PATTERNS.groupindex)
#: Lengths of the word beginnings that may stand for all their endings.
_STEMS = (4, 5, 6)
#: Labelled texts with a threat from which on its weight is learned.
_LEARNED = 10


@dataclass
class Grammar:
    """The learned insults (a word, or a beginning that ends in ``*``) and pattern weights."""

    insults: frozenset[str]
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._classes = dict(_SYMBOLS)

    def symbol(self, word: str) -> str:
        """The class of a word: insults first."""
        found = self._classes.get(word)
        if found is None:
            insult = word in self.insults or any(word[:n] + "*" in self.insults for n in _STEMS)
            found = "I" if insult else "."
            if len(self._classes) > 500_000:
                self._classes = dict(_SYMBOLS)
            self._classes[word] = found
        return found

    def features(self, text: str | None) -> np.ndarray:
        """How often each pattern occurs in the text's clauses, on a log scale."""
        symbols = "".join(map(self.symbol, _TOKEN.findall((text or "").lower())))
        if not any(c in symbols for c in "ITFKB"):
            return np.zeros(len(PATTERNS))
        counts = Counter(match.lastgroup for match in _PATTERNS.finditer(symbols))
        return np.log1p([counts[name] for name in PATTERNS])

    def score(self, text: str | None) -> float:
        """0 to 1; the higher, the likelier the text is toxic."""
        return float(1 / (1 + math.exp(-float(self.features(text) @ self.weights + self.bias))))


def _terms(text: str) -> set[str]:
    """Words of a text and their beginnings, each once."""
    words = {w for w in re.findall(r"\w+", text.lower()) if len(w) > 2}
    return words | {w[:n] + "*" for w in words for n in _STEMS if len(w) >= n}


def fit(rows: list[tuple[str | None, int]]) -> Grammar:
    """Learn the grammar's insults and weights from (text, toxic 0 or 1)."""
    # Near copies would lend all their words the weight of many texts: one of them counts.
    distinct = {}
    for text, toxic in sorted((text or "", toxic) for text, toxic in rows):
        words = text.lower().split()
        distinct.setdefault(min((xxhash.xxh64_intdigest(" ".join(words[k : k + 5])) for k in range(max(1, len(words) - 4))), default=0), (text, toxic))
    texts = list(distinct.values())
    total, toxic_texts = len(texts), sum(toxic for _, toxic in texts)
    if not 0 < toxic_texts < total:
        bias = -4.0 if not toxic_texts else 4.0
        return Grammar(frozenset(), _with_threats(np.zeros(len(PATTERNS)), bias), bias)
    share, seen, seen_toxic = toxic_texts / total, Counter(), Counter()
    for text, toxic in texts:
        terms = _terms(text)
        seen.update(terms)
        if toxic:
            seen_toxic.update(terms)
    # Likelihood ratio of a term's toxic share against the share of all texts, beyond chance for so many terms.
    insults, tested = set(), sum(count >= 3 for count in seen.values())
    for term, a in seen_toxic.items():
        c = seen[term] - a
        if a >= 3 and a >= 9 * c:
            evidence = a * math.log(a / (a + c) / share) + (c * math.log(c / (a + c) / (1 - share)) if c else 0)
            if evidence > math.log(tested) + 1:
                insults.add(term)
    grammar = Grammar(frozenset(insults), np.zeros(len(PATTERNS)), 0.0)
    x = np.array([grammar.features(text) for text, _ in texts])
    y = np.array([toxic for _, toxic in texts], float)
    grammar.weights, grammar.bias = _logistic(x, y)
    if np.count_nonzero(x[:, PATTERNS.index("threat")]) < _LEARNED:
        grammar.weights = _with_threats(grammar.weights, grammar.bias)
    return grammar


def _with_threats(weights: np.ndarray, bias: float) -> np.ndarray:
    """The weights, with that of threats such that a single one makes a text toxic."""
    weights = weights.copy()
    weights[PATTERNS.index("threat")] = max(0, 1 - bias) / math.log(2)
    return weights


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.array([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> Grammar:
    """Fit the grammar on at most SAMPLE labelled texts.

    ``labels`` (doc_id, toxic) is sampled by a hash of doc_id among the rows where ``usable``, a
    condition on doc_id, holds.
    """
    chosen = columns(labels, doc_id="long", toxic="int").where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(usable)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # The sample has SAMPLE rows of two numbers at most, so it is sent to the texts.
    texts = columns(docs, doc_id="long", text="string").join(F.broadcast(chosen), "doc_id")
    return fit([(row["text"], row["toxic"]) for row in texts.select("text", "toxic").toLocalIterator()])


def score(docs: DataFrame, grammar: Grammar, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text`` (double, 0 to 1) in ``column``.

    A null or empty text has no clause and gets the lowest score; an input column of that name
    is replaced.
    """
    kept = docs.drop(column)
    sent = docs.sparkSession.sparkContext.broadcast(grammar)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([sent.value.score(text) for text in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, column])

    return map_batches(kept, add, StructType(list(kept.schema)).add(column, "double"))


def keep_civil(docs: DataFrame, grammar: Grammar, below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (with a column text) whose score is lower than ``below``."""
    sent = docs.sparkSession.sparkContext.broadcast(grammar)

    def civil(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([sent.value.score(text) < below for text in batch["text"].to_pylist()], pa.bool_()))

    return map_batches(docs, civil, docs.schema)
