"""Document fingerprints from the terms that tell documents apart, after I-Match.

Words that most documents hold say nothing about one of them, and words that hardly any other
holds are often slips. What lies between, by inverse document frequency, forms the lexicon. A
document's terms within it are sorted and hashed, once for each of several random subsets of the
lexicon: an edited document keeps the hashes of the subsets that its changed terms aren't in.
Small subsets outlast large edits and large subsets notice small ones, so sizes are graded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.llm.common import columns, id_range, stage

#: Inverse document frequencies (base 2) that the lexicon keeps: a term in one of 8 to one of 1024 documents.
IDF_BAND = (3.0, 10.0)
#: Subsets of the lexicon: four each that keep a 4th, an 8th ... a 512th of its terms.
SUBSETS = tuple((number, 2 ** (2 + number // 4)) for number in range(32))


#: Ends every list of terms, so that a document without any term of the lexicon still counts.
_END = 0


def terms(text: Column) -> Column:
    """The distinct words (runs of letters and digits, in lower case) of a text, as 32-bit hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda word: F.hash(word))), F.hash(F.lit("")))


def lexicon(texts: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """The terms of ``texts`` (text) within the band: column term.

    The band's upper end bounds the lexicon: at 10, it has at most 1024 times as many terms as an
    average document.
    """
    n_docs = texts.count()
    known = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    return known.where(F.log2(F.lit(n_docs) / F.col("df")).between(*band)).select("term")


def _hashes(ordered: Column, digest: Column) -> Column:
    """One hash per subset of a document's sorted terms, null for those it has no term in; a document
    without any term of the lexicon is told by its whole text."""
    hashes = []
    for number, size in SUBSETS:
        held = F.aggregate(ordered, F.lit(0), lambda so_far, term: F.when(
            F.hash(term, F.lit(number)).bitwiseAND(size - 1) == 0, F.hash(so_far, term)).otherwise(so_far))
        hashes.append(F.when(F.size(ordered) == 0, digest).when(held != 0, held))
    return F.array(*hashes)


def fingerprint(texts: DataFrame, words: DataFrame, **names: str) -> DataFrame:
    """``texts`` with fingerprints by the lexicon ``words``: an array of hashes, one per subset.

    ``texts`` has a unique ``key``; ``names`` maps each fingerprint's name to the column that holds its text.
    """
    rest = F.struct(*[name for name in texts.columns if name not in names.values()], *[F.hash(text).alias(f"_{name}") for name, text in names.items()])
    lists = F.array(*[F.array_append(terms(F.col(text)), _END) for text in names.values()])
    each = texts.select("key", rest.alias("rest"), F.posexplode(lists).alias("part", "terms")).select("key", "rest", "part", F.explode("terms").alias("term"))
    # Only one row of each document carries its other columns. Spark broadcasts the lexicon if it
    # is small enough, and joins by shuffling otherwise.
    each = each.withColumn("rest", F.when((F.col("part") == 0) & (F.col("term") == _END), F.col("rest"))).join(
        words.union(words.sparkSession.range(1).select(F.lit(_END))).distinct(), "term", "left_semi")
    found = each.groupBy("key").agg(F.any_value("rest", F.lit(True)).alias("rest"), *[
        F.collect_list(F.when(F.col("part") == part, F.col("term"))).alias(f"_{name}") for part, name in enumerate(names)])
    found = found.withColumns({f"_{name}": F.sort_array(F.array_remove(f"_{name}", _END)) for name in names})
    return found.select("rest.*", *[_hashes(F.col(f"_{name}"), F.col(f"rest._{name}")).alias(name) for name in names]).drop(*[f"_{name}" for name in names])


def as_text(hashes: Column) -> Column:
    """A fingerprint in hexadecimal digits, eight per subset; dashes where the document has no term."""
    return F.array_join(F.transform(hashes, lambda x: F.coalesce(F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8)), F.lit("-" * 8))), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes of two fingerprints, among subsets that either has a term in."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same))
    either = F.size(F.filter(F.zip_with(one, other, lambda a, b: F.coalesce(a, b)), lambda x: x.isNotNull()))
    return F.when(either > 0, equal / either).otherwise(0.0)


def with_next(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` (doc_id, tie and others) with ``next_<value>``: ``value`` of the row that follows by
    descending doc_id, then tie; null ids come last, and the last row is followed by the first.

    Rows are dealt to ranges of doc_id, and each range also gets the first row of the one after it,
    so no task sees more than a range and every row moves once.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumn("_place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("_part", id_range(rows, "doc_id", parts))
    # One row per range.
    firsts, downwards = placed.groupBy("_part").agg(F.max("_place").alias("_place")), Window.orderBy(F.desc("_part"))
    hosts = firsts.select("_place", F.coalesce(F.lag("_part").over(downwards), F.min("_part").over(Window.partitionBy())).alias("_host"))
    guests = placed.join(F.broadcast(hosts), "_place").withColumn("_part", F.col("_host")).select(*placed.columns, F.lit(True).alias("_guest"))
    order = Window.partitionBy("_part").orderBy("_guest", F.desc("_place"), "tie")
    both = placed.withColumn("_guest", F.lit(False)).unionByName(guests).repartitionById(parts, "_part")
    return both.withColumn(f"next_{value}", F.lead(value).over(order)).where(~F.col("_guest")).drop("_place", "_part", "_guest")


def edited_copies(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) beside an edited one, to see how well fingerprints outlast edits.

    The edited text has its last half replaced by the beginning of the next document's text, by
    descending doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (see
    :func:`as_text`), near_edited and near_next (:func:`likeness` to the edited text and to the next
    document), one row per input row. A null text is read as empty; a null doc_id comes last; rows
    that share an id are ordered by text; a sole document is its own next one; an empty table gives
    an empty result. Other columns are ignored.
    """
    texts = columns(docs, doc_id="long", text="string").withColumn("text", F.coalesce("text", F.lit("")))
    pairs = with_next(texts.withColumn("tie", F.xxhash64("text")), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    pairs = pairs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "tie", F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    found = with_next(stage(fingerprint(pairs, stage(lexicon(texts), "lexicon"), own="text", edited="edited"), "fingerprints"), "own")
    return found.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
