"""URL rules looked up by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. Each URL is expanded into every suffix of its
host joined with every folder prefix of its path; rules are stored under the expression of
their own host and folder. An equi-join on a short hash prefix finds the few candidates, whose
full digests and exact path are then confirmed, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns

_PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"^(?s:.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict of ``rules`` (host, path, verdict) on each URL of ``pages`` (page_id, url).

    A rule fits its host and all subdomains if the URL's path starts with the rule's; an empty
    path starts with no slash, so it fits no rule that names one. The longest rule wins, of
    equally long ones that with the longer host, then ``block``. Returns page_id, url, host,
    path, rule (host and path of the winner, or null) and verdict, one row per input row; URLs
    that no rule fits, null and malformed ones get ``otherwise``.
    """
    wanted = columns(rules, host="string", path="string", verdict="string").where("host IS NOT NULL").select(
        F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256)
    wanted = wanted.distinct().withColumn("rule_digest", digest).withColumn("short", F.substring("rule_digest", 1, _PREFIX_DIGITS))

    # Expressions longer than the rules' longest can't match, however long a URL is.
    most_labels, most_folders = wanted.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split(_folder(F.col("rule_path")), "/")))).first()

    # Equal rows are judged once and repeated at the end.
    urls = columns(pages, page_id="long", url="string").groupBy("page_id", "url").agg(F.count("*").alias("copies"))
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumn("host", host).withColumn("path", path)
    labels, folders = F.split("host", r"\."), F.split(_folder(F.col("path")), "/")
    last = F.least(F.size(labels), F.lit(most_labels or 1))
    suffixes = F.transform(F.sequence(F.lit(1), last), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    deepest = F.least(F.size(folders), F.lit(most_folders or 1)) - 1
    prefixes = F.transform(F.sequence(F.lit(0), deepest), lambda k: F.when(k == 0, "").otherwise(
        F.concat(F.array_join(F.slice(folders, F.lit(1), k), "/"), F.lit("/"))))
    urls = urls.withColumn("digests", F.flatten(F.transform(suffixes, lambda s: F.transform(
        prefixes, lambda p: F.sha2(F.concat(s, F.lit("\n"), p), 256)))))

    found = urls.withColumn("digest", F.explode("digests")).drop("digests").withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS))
    found = found.join(wanted, "short", "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block", "rule_path", "rule_host")
    winner = F.max(F.when(fits, F.struct(order.alias("order"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))))
    judged = found.groupBy("page_id", "url", "host", "path", "copies").agg(winner.alias("winner"))
    return judged.select("page_id", "url", "host", "path", F.col("winner.rule").alias("rule"),
                         F.coalesce("winner.verdict", F.lit(otherwise)).alias("verdict"),
                         F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
