"""Habitat models against a direct fit, and nearest names against comparing all pairs, on invented rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quadrat.operators import models, spelling
from tests.conftest import rows_of

COUNTS = "campaignid string, sample string, family string, genus string, species string, count double"
HABITAT = "campaignid string, sample string, depth double, reef double, relief double"


def fit_directly(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method for one taxon, with small steps at first."""
    b, ridge = np.zeros(4), np.diag([0, 0.01, 0.01, 0.01])
    for k in range(400):
        p = 1 / (1 + np.exp(-x @ b))
        b = b - min(1, 0.1 + k / 50) * np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ b)
    return b


def test_association_equals_a_direct_fit_of_each_taxon(spark):
    draw = np.random.default_rng(5)
    habitat = [(c, str(k), float(d), float(r), 2.0 if c == "flat" else float(s)) for c in ("a", "b", "flat") for k, (d, r, s) in
               enumerate(zip(draw.uniform(5, 60, 40), draw.random(40), draw.uniform(0, 5, 40)))]
    seen = {"deep": lambda c, d, r, s: d > 30, "reefy": lambda c, d, r, s: draw.random() < r, "rare": lambda c, d, r, s: c == "a" and d > 58 or d < 6,
            "flat only": lambda c, d, r, s: c == "flat" and draw.random() < 0.5, "everywhere": lambda *_: True}
    counts = [(c, k, "F", "G", name, 3.0) for c, k, *place in habitat for name, rule in seen.items() if rule(c, *place)]
    counts += [("a", "no habitat", "F", "G", "deep", 1.0)]
    samples = spark.createDataFrame([row[:2] for row in habitat] + [("a", "no habitat")], "campaignid string, sample string")
    found = {row.species: row for row in models.habitat_association(
        spark.createDataFrame(counts, COUNTS), samples, spark.createDataFrame(habitat, HABITAT)).collect()}
    assert "everywhere" not in found and len(found) >= 3
    for name, row in found.items():
        present = {(c, k) for c, k, _, _, species, _ in counts if species == name}
        campaigns = {c for c, _ in present}
        rows = [r for r in habitat if r[0] in campaigns]
        x = np.array([r[2:] for r in rows])
        spread = x.std(0)
        x = np.where(x.min(0) < x.max(0), (x - x.mean(0)) / np.where(spread > 0, spread, 1), 0)
        want = fit_directly(np.column_stack([np.ones(len(x)), x]), np.array([float(r[:2] in present) for r in rows]))
        assert np.abs(np.array([row.intercept, row.b_depth, row.b_reef, row.b_relief]) - want).max() < 2e-6
        assert (row.n_samples, row.n_present) == (len(rows), sum(r[:2] in present for r in rows))


def test_samples_need_depth_reef_and_relief(spark):
    sheet = spark.createDataFrame([("c", "1", 4.0), ("c", "1", 6.0), ("c", "1", float("nan")), ("c", "1", None), ("c", "2", float("inf")), ("c", "3", 9.0)],
                                  "campaignid string, sample string, depth_m double")
    cover = spark.createDataFrame([("c", s, h, 0.25) for s in "123" for h in ("reef", "Macroalgae")], "campaignid string, sample string, habitat string, share double")
    relief = spark.createDataFrame([("c", "1", 2.0), ("c", "2", 1.0), ("c", "3", None)], "campaignid string, sample string, mean_relief double")
    assert rows_of(models.habitat_of_samples(sheet, cover, relief)) == [("c", "1", 5.0, 0.25, 2.0)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("landmarks", [1, 8])
def test_nearest_names_equal_comparing_all_pairs(spark, landmarks):
    draw = random.Random(7)
    listed = sorted({"".join(draw.choices("abcé ", k=draw.randint(1, 14))) for _ in range(120)})
    names = sorted({"".join(draw.choices("abcéx ", k=draw.randint(1, 14))) for _ in range(60)} | {"", listed[3], "z" * 40})
    found = spelling.nearest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in listed], "near_name string"), landmarks)
    want = []
    for name in names:
        distances = {other: edits(name, other) for other in listed}
        want += [(name, other, d) for other, d in distances.items() if d == min(distances.values())]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_suggestions_keep_ties_and_ignore_case_and_family(spark):
    unlisted = spark.createDataFrame(
        [("count", "c", "1", "F", "Pagrus", "auratos"), ("length", "c", "1", "F", "Pagrus", "auratos"), ("count", "c", "2", "F", "Pagrus", "auratos"),
         ("count", "c", "1", "X", "PAGRUS", "auratus"), ("count", "c", "1", "F", "Unknown", "auratus"), ("count", "c", "1", "F", "Pagrus", "spp")],
        "source string, campaignid string, sample string, family string, genus string, species string")
    traits = spark.createDataFrame([("F", "Pagrus", "auratus"), ("G", "Pagrus", "auratus"), ("F", "Pagrus", "auratis"), ("F", "Pagrus", "auratus")], "family string, genus string, species string")
    assert rows_of(spelling.unlisted_name_suggestions(unlisted, traits)) == [
        ("F", "Pagrus", "auratos", 2, "F", "Pagrus", "auratis", 1), ("F", "Pagrus", "auratos", 2, "F", "Pagrus", "auratus", 1),
        ("F", "Pagrus", "auratos", 2, "G", "Pagrus", "auratus", 1),
        ("X", "PAGRUS", "auratus", 1, "F", "Pagrus", "auratus", 0), ("X", "PAGRUS", "auratus", 1, "G", "Pagrus", "auratus", 0)]
    assert spelling.unlisted_name_suggestions(unlisted, traits.limit(0)).isEmpty()
