"""Models of where taxa live, fitted for all taxa at once.

Each taxon has its own logistic regression, but all share one table of deployments and one loop:
every round adds up the slope and curvature of all taxa's errors, then moves each taxon's
coefficients by a Newton step.  Deployments x taxa never exist as rows: blocks of deployments meet
lists of their campaign's taxa, and a task multiplies one by the other and keeps the sums alone.
What is known of the deployments with a taxon enters as sums taken once.  Only the number of open
taxa reaches the driver, and the coefficients, a few numbers per taxon, are checkpointed between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, TAXON
from quadrat.operators.habitat import REEF
from quadrat.session import checkpoint_root

PREDICTORS = ("depth", "reef", "relief")
# Weight of the squared coefficients (without the intercept) beside the mean error.
PENALTY = 0.005
# A Newton step this small changes no digit that is reported.
SMALLEST_STEP = 1e-8
MOST_ROUNDS = 100
# Deployments and taxa that are multiplied at once.
BLOCK, LIST = 4096, 512


def habitat_of_samples(samples: DataFrame, cover: DataFrame, relief: DataFrame) -> DataFrame:
    """Deployments with a depth, a reef share and a relief: one row each.

    ``samples`` is the deployment sheet, whose finite depths are averaged;
    ``cover`` and ``relief`` are the habitat cover and relief statistics.
    """
    finite = F.when(F.abs("depth_m") < float("inf"), F.col("depth_m"))
    depth = samples.groupBy(*SAMPLE_KEY).agg(F.avg(finite).alias("depth"))
    reef = cover.where(F.col("habitat") == REEF).select(*SAMPLE_KEY, F.col("share").alias("reef"))
    return (depth.join(reef, list(SAMPLE_KEY)).join(relief.select(*SAMPLE_KEY, F.col("mean_relief").alias("relief")), list(SAMPLE_KEY))
            .dropna(subset=list(PREDICTORS)))


def habitat_association(positive: DataFrame, ok_samples: DataFrame, habitat: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """How each taxon's presence depends on depth, reef cover and relief.

    ``positive`` holds the non-zero counts, ``ok_samples`` the successful
    deployments and ``habitat`` their predictors (:func:`habitat_of_samples`).
    A taxon is looked for in all deployments of the campaigns that counted it;
    one present, or absent, in all of them has no row.  Predictors are scaled
    to mean 0 and deviation 1 per taxon, so coefficients compare.
    """
    checkpoint_root(positive.sparkSession)
    size, each = len(PREDICTORS) + 1, range(1, len(PREDICTORS) + 1)
    placed = ok_samples.select(*SAMPLE_KEY).join(habitat, list(SAMPLE_KEY)).checkpoint()
    # All predictors on one scale, so that sums over deployments lose no digits.
    whole = placed.agg(*[f(p).alias(f"{name}_{p}") for p in PREDICTORS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    placed = placed.select(*SAMPLE_KEY, *[((F.col(p) - F.lit(whole[f"mean_{p}"])) / F.lit(whole[f"sd_{p}"] or 1.0)).alias(f"z{k}")
                                          for k, p in enumerate(PREDICTORS, 1)])
    # Per campaign and taxon: the deployments with it, and their predictors' sums.
    seen = (positive.select(*SAMPLE_KEY, *TAXON).join(placed, list(SAMPLE_KEY), "left").groupBy("campaignid", *TAXON)
            .agg(F.count("z1").alias("y0"), *[F.coalesce(F.sum(f"z{k}"), F.lit(0.0)).alias(f"y{k}") for k in each]).checkpoint())
    campaigns = placed.groupBy("campaignid").agg(F.count("*").alias("n"), *[f(f"z{k}").alias(f"{name}{k}") for k in each for name, f in
                                                                            (("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))])
    share = {k: F.sum(F.col("n") * F.col(f"mean{k}")) / F.sum("n") for k in each}
    taxa = seen.join(campaigns, "campaignid").groupBy(*TAXON).agg(
        F.sum("n").alias("n"), *[F.sum(f"y{k}").alias(f"y{k}") for k in range(size)], *[share[k].alias(f"m{k}") for k in each],
        *[F.when(F.min(f"low{k}") < F.max(f"high{k}"), 1 / F.sqrt(F.sum(F.col("n") * (F.col(f"var{k}") + F.col(f"mean{k}") * F.col(f"mean{k}"))) / F.sum("n") - share[k] * share[k]))
          .otherwise(0.0).alias(f"r{k}") for k in each])
    # Numbers that stay the same from here on, as they are written with the rows.
    taxa = taxa.where((F.col("y0") > 0) & (F.col("y0") < F.col("n"))).withColumn("taxon", F.monotonically_increasing_id()).checkpoint()
    fitted = fit_logistic(placed, seen.select("campaignid", *TAXON).join(taxa.select(*TAXON, "taxon"), list(TAXON)).select("campaignid", "taxon").checkpoint(),
                          taxa, size, penalty)
    return taxa.join(fitted, "taxon").select(
        *TAXON, F.col("n").alias("n_samples"), F.col("y0").cast("long").alias("n_present"), F.round("b0", 6).alias("intercept"),
        *[F.round(f"b{k}", 6).alias(f"b_{p}") for k, p in enumerate(PREDICTORS, 1)])


def fit_logistic(placed: DataFrame, places: DataFrame, taxa: DataFrame, size: int, penalty: float) -> DataFrame:
    """Penalised logistic regressions of presence on the deployments' predictors, one per taxon.

    ``placed`` holds the deployments with their predictors ``z1`` ... and
    ``places`` the campaigns of each taxon.  ``taxa`` has, over all deployments
    of these campaigns, their number ``n``, the predictors' means ``m<k>`` and
    inverse deviations ``r<k>`` (0: constant), and over those with the taxon
    their number ``y0`` and the predictors' sums ``y<k>``.

    Returns the taxon numbers and coefficients ``b0`` ...  A step that makes a
    taxon's error grow is halved until it doesn't, so the search can't leave
    the one minimum there is.
    """
    each = range(size)
    blocks = _dealt(placed, "campaignid", F.xxhash64("sample"), BLOCK).groupBy("campaignid", "part").agg(
        F.flatten(F.collect_list(F.array(*[F.col(f"z{k}") for k in each[1:]]))).alias("z")).drop("part").checkpoint()
    lists = _dealt(places, "campaignid", F.xxhash64("taxon"), LIST).checkpoint()
    items = blocks.groupBy("campaignid").count().join(lists.groupBy("campaignid").agg(F.count_distinct("part").alias("lists")), "campaignid")
    tasks = (items.agg(F.sum(F.col("count") * F.col("lists"))).first()[0] or 0) // 4 + 1
    state = taxa.select("taxon", *[F.lit(0.0).alias(f"{name}{k}") for name in "bs" for k in each], F.lit(1.0).alias("part"),
                        F.lit(float("inf")).alias("error"), F.lit(True).alias("open")).checkpoint()
    for _ in range(MOST_ROUNDS):
        trial = state.where("open").select("taxon", "b0", *[(F.col(f"b{k}") + F.col("part") * F.col(f"s{k}")).alias(f"t{k}") for k in each]).join(taxa, "taxon")
        # The same coefficients for predictors that aren't scaled to the taxon's deployments.
        plain = [F.col(f"t{k}") * F.col(f"r{k}") for k in each[1:]]
        first = F.col("t0") - sum((c * F.col(f"m{k}") for k, c in enumerate(plain[1:], 2)), plain[0] * F.col("m1"))
        asked = (lists.join(trial.select("taxon", F.array(first, *plain).alias("c")), "taxon").groupBy("campaignid", "part")
                 .agg(F.collect_list("taxon").alias("taxon"), F.flatten(F.collect_list("c")).alias("c")))
        sums = [f"e double, {', '.join(f'g{k} double' for k in each)}, {', '.join(f'h{i}{j} double' for i in each for j in each[i:])}"]
        added = (blocks.join(asked, "campaignid").select("z", "taxon", "c").repartition(tasks).mapInPandas(_multiply, f"taxon long, {sums[0]}")
                 .groupBy("taxon").agg(*[F.sum(name.split()[0]).alias(name.split()[0]) for name in sums[0].split(", ")]))
        moved = _advance(state.join(_scaled(trial.join(added, "taxon"), size, penalty), "taxon"), size)
        going = F.greatest(*[F.abs(f"s{k}") for k in each]) * F.col("part") > SMALLEST_STEP
        state = moved.withColumn("open", going).unionByName(state.where("NOT open")).checkpoint()
        if state.where("open").isEmpty():
            break
    return state.select("taxon", *[(F.col(f"b{k}") + F.col("part") * F.col(f"s{k}")).alias(f"b{k}") for k in each])


def _dealt(rows: DataFrame, key: str, order: Column, size: int) -> DataFrame:
    """``rows`` with a ``part`` number that splits each key's rows into parts of about ``size``."""
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("_parts"))
    return rows.join(parts, key).withColumn("part", F.pmod(order, F.col("_parts"))).drop("_parts")


def _multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block of deployments and taxon: sums of the error as if absent, its slopes and its curvatures."""
    for batch in batches:
        for z, taxon, c in zip(batch["z"], batch["taxon"], batch["c"]):
            coefficients = np.asarray(c).reshape(len(taxon), -1)
            x = np.asarray(z).reshape(-1, coefficients.shape[1] - 1)
            x = np.column_stack([np.ones(len(x)), x])
            score = x @ coefficients.T
            small = np.exp(-np.abs(score))
            chance = np.where(score >= 0, 1.0, small) / (1 + small)
            i, j = np.triu_indices(x.shape[1])
            error = (np.maximum(score, 0) + np.log1p(small)).sum(0)
            out = np.column_stack([error, chance.T @ x, (small / (1 + small) ** 2).T @ (x[:, i] * x[:, j])])
            names = ["e", *[f"g{k}" for k in range(x.shape[1])], *[f"h{a}{b}" for a, b in zip(i, j)]]
            yield pd.DataFrame(out, columns=names).assign(taxon=np.asarray(taxon))


def _scaled(sums: DataFrame, size: int, penalty: float) -> DataFrame:
    """Per taxon and its trial coefficients ``t``: error, slopes ``g`` and curvatures ``h`` of the mean over its deployments, predictors scaled."""
    each = range(size)
    m = [F.lit(0.0), *[F.col(f"m{k}") for k in each[1:]]]
    r = [F.lit(1.0), *[F.col(f"r{k}") for k in each[1:]]]
    h = lambda i, j: F.col(f"h{min(i, j)}{max(i, j)}")
    present = [F.col("y0"), *[(F.col(f"y{k}") - m[k] * F.col("y0")) * r[k] for k in each[1:]]]
    slope = [F.col("g0"), *[(F.col(f"g{k}") - m[k] * F.col("g0")) * r[k] for k in each[1:]]]
    bend = {(i, j): (h(i, j) - (m[i] * h(0, j) if i else 0) - (m[j] * h(0, i) if j else 0) + (m[i] * m[j] * h(0, 0) if i else 0)) * r[i] * r[j]
            for i in each for j in each[i:]}
    squares = sum((F.col(f"t{k}") * F.col(f"t{k}") for k in each[2:]), F.col("t1") * F.col("t1"))
    fit = sum((F.col(f"t{k}") * present[k] for k in each[1:]), F.col("t0") * present[0])
    return sums.select(
        "taxon", *[f"t{k}" for k in each], ((F.col("e") - fit) / F.col("n") + penalty * squares).alias("new_error"),
        *[((slope[k] - present[k]) / F.col("n") + (2 * penalty * F.col(f"t{k}") if k else 0)).alias(f"g{k}") for k in each],
        *[(value / F.col("n") + (2 * penalty if i == j and i else 0)).alias(f"h{i}{j}") for (i, j), value in bend.items()])


def _advance(state: DataFrame, size: int) -> DataFrame:
    """Accept the trial coefficients and find the next step, or halve the last one if the error grew."""
    solved, step = solve(state, size)
    # Rounding may raise the error a little at the minimum itself.
    better = F.col("new_error") <= F.col("error") + 1e-11 * F.abs("new_error")
    either = lambda new, old: F.when(better, new).otherwise(old)
    return solved.select("taxon", *[either(F.col(f"t{k}"), F.col(f"b{k}")).alias(f"b{k}") for k in range(size)],
                         *[either(-step[k], F.col(f"s{k}")).alias(f"s{k}") for k in range(size)],
                         either(F.lit(1.0), F.col("part") / 2).alias("part"), either(F.col("new_error"), F.col("error")).alias("error"))


def solve(df: DataFrame, size: int) -> tuple[DataFrame, list[Column]]:
    """Solve each row's equations h x = g, where ``h`` is symmetric with positive eigenvalues and only ``h<i><j>``, i <= j, is held.

    One projection per eliminated unknown keeps the expressions short.
    """
    for k in range(size - 1):
        share = {i: F.col(f"h{k}{i}") / F.col(f"h{k}{k}") for i in range(k + 1, size)}
        df = df.withColumns({f"h{i}{j}": F.col(f"h{i}{j}") - share[i] * F.col(f"h{k}{j}") for i in share for j in range(i, size)}
                            | {f"g{i}": F.col(f"g{i}") - share[i] * F.col(f"g{k}") for i in share})
    for i in reversed(range(size)):
        rest = sum((F.col(f"h{i}{j}") * F.col(f"_x{j}") for j in range(i + 1, size)), F.lit(0.0))
        df = df.withColumn(f"_x{i}", (F.col(f"g{i}") - rest) / F.col(f"h{i}{i}"))
    return df, [F.col(f"_x{k}") for k in range(size)]
