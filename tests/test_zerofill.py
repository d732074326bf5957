"""Zero-filled count and length tables and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadrat.operators import zerofill
from tests.conftest import rows_of
from tests.test_abundance import POINTS, pt

SAMPLES = "campaignid string, sample string, successful_count string, successful_length string"
LENGTHS = ("campaignid string, opcode string, sample string, kind string, family string, "
           "genus string, species string, number long, length_mm double, range_mm double, "
           "rms_mm double, precision_mm double")
C = "2024-04_Test_stereo-BRUVs"

# All deployments, measurements and taxa in these tests are made up for the tests.


def sheet(spark):
    return spark.createDataFrame([(C, "1", "Yes", "Yes"), (C, "2", "Yes", "Yes"),
                                  (C, "3", "Yes", "No"), (C, None, "Yes", "Yes"),
                                  ("2020-01_Empty_BOSS", "9", "Yes", "Yes")], SAMPLES)


def test_complete_count_crosses_campaign_samples_and_taxa(spark):
    points = spark.createDataFrame([pt("1", 1, "a", "2"), pt("2", 1, "b", "3"),
                                    pt("1", 1, "c", "1", family="NA")], POINTS)
    dense = zerofill.complete_count(points, sheet(spark), rows_per_task=2)
    got = rows_of(dense.select("sample", "species", "count"))
    assert got == [("1", "a", 2.0), ("1", "b", 0.0), ("2", "a", 0.0), ("2", "b", 3.0),
                   ("3", "a", 0.0), ("3", "b", 0.0)]
    matrix = {r["sample"]: (r["counts"], r["total"]) for r in
              zerofill.count_matrix(zerofill.positive_counts(points, sheet(spark)),
                                    zerofill.successful_samples(sheet(spark))).collect()}
    assert matrix["1"] == ({"Labridae Coris a": 2.0, "Labridae Coris b": 0.0}, 2.0)
    assert matrix["9"] == ({}, 0.0)
    positive = zerofill.positive_counts(points, sheet(spark))
    ok = zerofill.successful_samples(sheet(spark))
    rich = {r["sample"]: (r["n_taxa"], r["total_abundance"]) for r in
            zerofill.species_richness(positive, ok).collect()}
    assert rich == {"1": (1, 2.0), "2": (1, 3.0), "3": (0, 0.0), "9": (0, 0.0)}
    freq = {r["species"]: (r["n_samples"], r["n_present"], r["mean_count"])
            for r in zerofill.frequency_of_occurrence(positive, ok).collect()}
    assert freq == {"a": (3, 1, 2.0 / 3), "b": (3, 1, 1.0)}


def test_complete_length_expands_numbers_and_adds_zero_rows(spark):
    lengths = spark.createDataFrame([
        (C, "1", None, "length", "Labridae", "Coris", "a", 2, 100.0, 1.0, 2.0, 3.0),
        (C, None, "2", "point3d", "Labridae", "Coris", "b", 1, None, 1.0, 2.0, None),
        (C, "2", None, "length", "Labridae", "Coris", "a", 0, 50.0, 1.0, 2.0, 3.0),
        (C, "2", None, "length", "Labridae", "Coris", "a", None, 60.0, 1.0, 2.0, 3.0),
        (C, "3", None, "length", "Labridae", "Coris", "c", 5, 70.0, 1.0, 2.0, 3.0),
        (C, "1", None, "length", "unknown", "Coris", "d", 1, 70.0, 1.0, 2.0, 3.0),
    ], LENGTHS)
    table, dropped = zerofill.complete_length_parts(lengths, sheet(spark), rows_per_task=3)
    got = rows_of(table.select("sample", "species", "number", "length_mm"))
    assert got == [("1", "a", 1, 100.0), ("1", "a", 1, 100.0), ("1", "b", 0, None),
                   ("2", "a", 0, None), ("2", "b", 1, None)]
    assert dropped.count() == 1
    freq = rows_of(zerofill.length_frequency(table).select("species", "length_class", "n_fish"))
    assert freq == [("a", 100.0, 2)]


def test_results_ignore_partitioning(spark):
    points = spark.createDataFrame([pt(str(s), f, sp, str(n)) for s in range(1, 4)
                                    for f in range(3) for sp, n in (("a", f), ("b", 3 - f))],
                                   POINTS)
    samples = spark.createDataFrame([(C, str(s), "Yes", "Yes") for s in range(1, 4)], SAMPLES)
    one = rows_of(zerofill.complete_count(points.coalesce(1), samples, rows_per_task=10**9))
    many = rows_of(zerofill.complete_count(points.repartition(7), samples, rows_per_task=1))
    assert one == many
    assert sum(r[-1] for r in one) == 3 * (2 + 3)


def test_densify_equals_the_campaign_product_for_any_salting(spark):
    samples = spark.createDataFrame([("A", str(i)) for i in range(13)] + [("B", "x"), ("C", "y")],
                                    "campaignid string, sample string")
    taxa = spark.createDataFrame([("A", "F", "G", f"s{j}") for j in range(7)] + [("B", "F", "G", "b")],
                                 "campaignid string, family string, genus string, species string")
    want = sorted((c, s, sp) for c, s in [("A", str(i)) for i in range(13)] + [("B", "x")]
                  for c2, _, _, sp in [("A", "F", "G", f"s{j}") for j in range(7)] + [("B", "F", "G", "b")]
                  if c == c2)
    for rows_per_task in (1, 5, 10**9):
        got = sorted((r["campaignid"], r["sample"], r["species"])
                     for r in zerofill.densify(samples, taxa, rows_per_task).collect())
        assert got == want


def test_one_large_campaign_spreads_over_many_tasks(spark):
    samples = spark.range(4000).select(F.lit("c").alias("campaignid"), F.col("id").cast("string").alias("sample"))
    taxa = spark.range(50).select(F.lit("c").alias("campaignid"), F.lit("f").alias("family"), F.lit("g").alias("genus"),
                                  F.col("id").cast("string").alias("species"))
    dense = zerofill.densify(samples, taxa, rows_per_task=10_000)
    sizes = [r["count"] for r in dense.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) <= 50_000


def _counted(spark, rows):
    """Non-zero counts, and an accumulator of how many of them were computed."""
    read = spark.sparkContext.accumulator(0)

    def passing(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    df = spark.createDataFrame(rows, "campaignid string, sample string, family string, genus string, species string, scientific string, count double")
    return df.mapInPandas(passing, df.schema), read


COUNTED = [("c", "1", "F", "G", "a", "F G a", 2.0), ("c", "2", "F", "G", "b", "F G b", 1.0), ("d", "1", "F", "G", "a", "F G a", 4.0)]


def test_count_matrix_does_not_gather_a_campaign_in_one_task(spark):
    positive, _ = _counted(spark, COUNTED)
    samples = spark.createDataFrame([("c", "1"), ("c", "2"), ("d", "1"), ("e", "1")], "campaignid string, sample string")
    matrix = zerofill.count_matrix(positive, samples)
    assert "SortMergeJoin" not in matrix._jdf.queryExecution().executedPlan().toString()
    assert {(r["campaignid"], r["sample"]): (r["counts"], r["total"]) for r in matrix.collect()} == {
        ("c", "1"): ({"F G a": 2.0, "F G b": 0.0}, 2.0), ("c", "2"): ({"F G a": 0.0, "F G b": 1.0}, 1.0),
        ("d", "1"): ({"F G a": 4.0}, 4.0), ("e", "1"): ({}, 0.0)}


def test_region_abundance_reads_the_counts_once(spark):
    positive, read = _counted(spark, COUNTED)
    samples = spark.createDataFrame([("c", "1"), ("c", "2"), ("d", "1")], "campaignid string, sample string")
    regions = spark.createDataFrame([("c", "1", "west"), ("d", "1", "west")], "campaignid string, sample string, marine_region string")
    found = {(r["marine_region"], r["species"]): (r["n_samples"], r["n_present"], r["mean_count"])
             for r in zerofill.region_abundance(positive, samples, regions).collect()}
    assert found == {("west", "a"): (2, 2, 3.0), ("west", "b"): (1, 0, 0.0)}
    assert read.value == len(COUNTED)
