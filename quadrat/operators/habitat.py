"""Seabed habitat and relief from labelled image points.

Points carry a label uuid; the label scheme maps it to a class code and the
class hierarchy maps the code to ``level_1 .. level_8`` (``level_2`` is the
broad group, relief scores sit in ``level_5``).  Cover and relief statistics
are grouped aggregates per deployment: the per-class counts come from one
conditional-sum aggregate and the relief moments from weighted sums, so no
point is ever expanded into several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, TAXON, depth_bin, is_in, parse_number
from quadrat.session import checkpoint_root

LEVELS = tuple(f"level_{i}" for i in range(1, 9))
UNSCORABLE_CODE = "00000001"
# Label lineages that always resolve to the Unscorable class.
UNSCORABLE_LINEAGES = ("Unscorable", "3 Field of View > Open")

# relief_annotated spellings: these mark habitat points (NULL too) ...
HABITAT_MARKS = ("no", "No")
# ... and these mark relief points; any other value belongs to neither layer.
RELIEF_MARKS = ("yes", "Yes")

# Broad habitat classes, in report order, and the rules that assign them.
HABITAT_CLASSES = ("Macroalgae", "Seagrasses", "Sessile invertebrates", "Consolidated (hard)",
                   "Unconsolidated (soft)")
REEF_CLASSES = ("Macroalgae", "Seagrasses", "Sessile invertebrates", "Consolidated (hard)")
PLANT_GROUPS = ("Macroalgae", "Seagrasses")
SUBSTRATE_CLASSES = ("Consolidated (hard)", "Unconsolidated (soft)")
SESSILE_GROUPS = ("Sponges", "Sessile invertebrates", "Bryozoa", "Cnidaria", "Ascidians",
                  "Echinoderms")
UNSCORABLE_GROUPS = ("Unscorable", "Fishes")
UNSCORABLE = "Unscorable"
REEF = "reef"

# Column names of the wide cover table, one per class.
WIDE_NAMES = {"Macroalgae": "macroalgae", "Seagrasses": "seagrasses",
              "Sessile invertebrates": "sessile_invertebrates",
              "Consolidated (hard)": "consolidated_hard",
              "Unconsolidated (soft)": "unconsolidated_soft", REEF: "reef"}

DEEP_PLANT_DEPTH_M = 70.0


def is_habitat_point():
    return is_in("relief_annotated", HABITAT_MARKS, include_null=True)


def is_relief_point():
    return is_in("relief_annotated", RELIEF_MARKS)


def label_codes(label_scheme: DataFrame) -> DataFrame:
    """uuid -> caab_code, one row per uuid."""
    return label_scheme.groupBy("uuid").agg(F.min("caab_code").alias("caab_code"))


def resolve_labels(points: DataFrame, label_scheme: DataFrame, classes: DataFrame) -> DataFrame:
    """Seabed points with a class code and the class hierarchy levels.

    Unscorable lineages are forced to the Unscorable code; codes shared by two
    labels resolve to the single class of that code.
    """
    coded = (points.join(label_codes(label_scheme).withColumnRenamed("uuid", "label_uuid"),
                         ["label_uuid"], "left")
             .withColumn("caab_code",
                         F.when(is_in("label_lineage_names", UNSCORABLE_LINEAGES),
                                F.lit(UNSCORABLE_CODE)).otherwise(F.col("caab_code"))))
    levels = classes.select("caab_code", *LEVELS, *TAXON)
    return (coded.join(levels, ["caab_code"], "left")
            .select("point_id", *SAMPLE_KEY, "view", "relief_annotated", "label_lineage_names",
                    "caab_code", *LEVELS, *TAXON))


def benthos_counts(resolved: DataFrame) -> DataFrame:
    """Habitat points per deployment and class (code, levels, taxon), NULL a group."""
    return (resolved.where(is_habitat_point())
            .groupBy(*SAMPLE_KEY, "caab_code", *LEVELS, *TAXON)
            .agg(F.count(F.lit(1)).alias("count")))


def relief_counts(resolved: DataFrame) -> DataFrame:
    """Relief points per deployment and class (code and levels)."""
    return (resolved.where(is_relief_point())
            .groupBy(*SAMPLE_KEY, "caab_code", *LEVELS)
            .agg(F.count(F.lit(1)).alias("count")))


def _scorable(df: DataFrame) -> DataFrame:
    return df.where(F.col("level_2").isNotNull() & ~F.col("level_2").isin("", UNSCORABLE))


def habitat_upload_benthos(resolved: DataFrame) -> DataFrame:
    """Scorable habitat points per deployment and class levels, sample written as opcode."""
    return (_scorable(resolved.where(is_habitat_point()))
            .groupBy(*SAMPLE_KEY, *LEVELS, *TAXON).agg(F.count(F.lit(1)).alias("count"))
            .withColumnRenamed("sample", "opcode"))


def habitat_upload_relief(resolved: DataFrame) -> DataFrame:
    """Scorable relief points per deployment and class levels, sample written as opcode."""
    return (_scorable(resolved.where(is_relief_point()))
            .groupBy(*SAMPLE_KEY, *LEVELS).agg(F.count(F.lit(1)).alias("count"))
            .withColumnRenamed("sample", "opcode"))


def broad_habitat():
    """Broad class of a point or count row; first matching rule wins."""
    l2, l3 = F.col("level_2"), F.col("level_3")
    return (F.when(l2.isin(*PLANT_GROUPS), l2)
            .when(l3.isin(*SUBSTRATE_CLASSES), l3)
            .when(l2.isin(*SESSILE_GROUPS), F.lit("Sessile invertebrates"))
            .when(l2.isin(*UNSCORABLE_GROUPS), F.lit(UNSCORABLE)))


def habitat_cover_wide(benthos: DataFrame) -> DataFrame:
    """One row per deployment: points per broad class, reef, and the scorable total."""
    classed = (benthos.withColumn("habitat", broad_habitat())
               .where(F.col("habitat").isNull() | (F.col("habitat") != UNSCORABLE)))
    sums = [F.coalesce(F.sum(F.when(F.col("habitat") == h, F.col("count"))), F.lit(0).cast("long"))
            .alias(WIDE_NAMES[h]) for h in HABITAT_CLASSES]
    wide = classed.groupBy(*SAMPLE_KEY).agg(*sums, F.sum("count").alias("total_points_annotated"))
    reef = sum((F.col(WIDE_NAMES[h]) for h in REEF_CLASSES[1:]), F.col(WIDE_NAMES[REEF_CLASSES[0]]))
    return wide.withColumn("reef", reef).select(
        *SAMPLE_KEY, *[WIDE_NAMES[h] for h in HABITAT_CLASSES], "reef", "total_points_annotated")


def habitat_cover(benthos: DataFrame) -> DataFrame:
    """Six rows per deployment: five broad classes and reef, with points and share."""
    wide = habitat_cover_wide(benthos)
    names = [*HABITAT_CLASSES, REEF]
    stacked = wide.select(*SAMPLE_KEY, "total_points_annotated", *[
        F.col(WIDE_NAMES[h]).alias(h) for h in names]).unpivot(
        [*SAMPLE_KEY, "total_points_annotated"], names, "habitat", "count")
    return stacked.select(*SAMPLE_KEY, "habitat", "count", "total_points_annotated",
                          (F.col("count") / F.col("total_points_annotated")).alias("share"))


def habitat_presence(cover: DataFrame) -> DataFrame:
    return cover.select(*SAMPLE_KEY, "habitat", (F.col("count") > 0).alias("present"))


def relief_stats(relief: DataFrame) -> DataFrame:
    """Point-weighted mean and sample standard deviation of the relief score per deployment.

    The mean is NULL when any remaining score is not a number; the deviation
    uses the numeric scores only and is NULL with fewer than two points.
    """
    scored = (relief.where(F.col("level_5").isNotNull())
              .withColumn("x", parse_number("level_5"))
              .withColumn("w", F.col("count").cast("double")))
    numeric = F.col("x").isNotNull()
    agg = scored.groupBy(*SAMPLE_KEY).agg(
        F.sum("count").alias("n_points"),
        F.sum(F.when(~numeric, F.col("count"))).alias("_bad"),
        F.sum(F.when(numeric, F.col("w"))).alias("_n"),
        F.sum(F.when(numeric, F.col("w") * F.col("x"))).alias("_sx"),
        F.sum(F.when(numeric, F.col("w") * F.col("x") * F.col("x"))).alias("_sxx"))
    n, sx, sxx = F.col("_n"), F.col("_sx"), F.col("_sxx")
    var = (sxx - sx * sx / n) / (n - 1)
    return agg.select(
        *SAMPLE_KEY,
        F.when(F.col("_bad").isNull() & (n > 0), sx / n).alias("mean_relief"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("sd_relief"),
        "n_points")


def relief_distribution(relief: DataFrame) -> DataFrame:
    return (relief.groupBy(*SAMPLE_KEY, "level_5").agg(F.sum("count").alias("points")))


def habitat_summary(samples: DataFrame, cover: DataFrame, relief: DataFrame) -> DataFrame:
    """Each sheet row with its cover rows (or one NULL row) and its relief statistics."""
    sheet = samples.select(*SAMPLE_KEY, "latitude_dd", "longitude_dd", "depth_m")
    with_cover = sheet.join(cover, list(SAMPLE_KEY), "left")
    return (with_cover.join(relief.select(*SAMPLE_KEY, "mean_relief", "sd_relief"),
                            list(SAMPLE_KEY), "left")
            .select(*SAMPLE_KEY, "latitude_dd", "longitude_dd", "depth_m", "habitat", "count",
                    "total_points_annotated", "share", "mean_relief", "sd_relief"))


def deep_plants(summary: DataFrame, depth: float = DEEP_PLANT_DEPTH_M) -> DataFrame:
    return (summary.where(F.col("habitat").isin(*PLANT_GROUPS) & (F.col("count") > 0)
                          & (F.col("depth_m") > depth))
            .select(*SAMPLE_KEY, "depth_m", "habitat", "count"))


def depth_by_habitat(summary: DataFrame, width: float = 5.0,
                     depth_range: tuple[float, float] | None = None) -> DataFrame:
    """Point-weighted depth histogram per broad class, bins centred on multiples of ``width``.

    ``depth_range`` optionally keeps only depths within (low, high), both included.
    """
    if depth_range is not None:
        summary = summary.where(F.col("depth_m").between(*depth_range))
    return (summary.where((F.col("count") > 0) & F.col("depth_m").isNotNull())
            .groupBy("habitat", depth_bin("depth_m", width).alias("depth_bin"))
            .agg(F.sum("count").alias("points")))


def point_layers(points: DataFrame) -> DataFrame:
    """Points tagged with their layer: ``habitat`` or ``relief``; other marks dropped."""
    layer = F.when(is_habitat_point(), F.lit("habitat")).when(is_relief_point(), F.lit("relief"))
    return points.withColumn("layer", layer).where(F.col("layer").isNotNull())


# Points expected per successful image view.
POINTS_PER_VIEW = 20


def wrong_point_count(points: DataFrame, samples: DataFrame, per_view: int = POINTS_PER_VIEW) -> DataFrame:
    """Deployments whose annotated points differ from ``per_view`` times the successful views."""
    counted = (point_layers(points).groupBy("layer", *SAMPLE_KEY)
               .agg(F.count(F.lit(1)).alias("points_annotated")))
    fwd, bwd = F.col("successful_habitat_forward"), F.col("successful_habitat_backward")

    def views(c):
        return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))
    expected = (views(fwd) + views(bwd)) * F.lit(per_view)
    flags = (samples.select(*SAMPLE_KEY, "successful_habitat_forward", "successful_habitat_backward")
             .distinct().withColumn("expected", expected.cast("long"))
             .where(F.col("expected").isNotNull()))
    return (counted.join(flags, list(SAMPLE_KEY))
            .where(F.col("points_annotated") != F.col("expected"))
            .select("layer", *SAMPLE_KEY, "successful_habitat_forward",
                    "successful_habitat_backward", "points_annotated", "expected"))


def habitat_metadata_coverage(points: DataFrame, samples: DataFrame) -> DataFrame:
    """Layer deployments missing from the sheet, and sheet deployments missing from a layer."""
    layers = point_layers(points).select("layer", *SAMPLE_KEY).distinct()
    sheet = samples.where(F.col("sample").isNotNull()).select(*SAMPLE_KEY).distinct()
    no_meta = (layers.join(sheet, list(SAMPLE_KEY), "left_anti")
               .select("layer", F.lit("no_metadata").alias("side"), *SAMPLE_KEY))
    expected = sheet.withColumn("layer", F.explode(F.array(F.lit("habitat"), F.lit("relief"))))
    no_points = (expected.join(layers, ["layer", *SAMPLE_KEY], "left_anti")
                 .select("layer", F.lit("no_points").alias("side"), *SAMPLE_KEY))
    return no_meta.unionByName(no_points)


def unmapped_labels(resolved: DataFrame) -> DataFrame:
    """Lineages with no class code (both layers) or no broad group (habitat layer)."""
    layered = resolved.withColumn(
        "layer", F.when(is_habitat_point(), F.lit("benthos")).when(is_relief_point(), F.lit("relief")))
    no_code = (layered.where(F.col("layer").isNotNull() & F.col("caab_code").isNull())
               .select("layer", F.lit("no code").alias("reason"), "label_lineage_names"))
    no_level = (layered.where((F.col("layer") == "benthos") & F.col("level_2").isNull())
                .select("layer", F.lit("no level_2").alias("reason"), "label_lineage_names"))
    return (no_code.unionByName(no_level)
            .groupBy("layer", "reason", "label_lineage_names")
            .agg(F.count(F.lit(1)).alias("n_points")))


def abundance_with_habitat(richness: DataFrame, cover: DataFrame, relief: DataFrame) -> DataFrame:
    """Fish richness and abundance per deployment beside its reef share and mean relief."""
    reef = cover.where(F.col("habitat") == REEF).select(*SAMPLE_KEY, F.col("share").alias("reef_share"))
    return (richness.join(reef, list(SAMPLE_KEY), "left")
            .join(relief.select(*SAMPLE_KEY, "mean_relief"), list(SAMPLE_KEY), "left")
            .select(*SAMPLE_KEY, "n_taxa", "total_abundance", "reef_share", "mean_relief"))


LINEAGE_SEPARATOR = " > "


def _climb(labels: DataFrame) -> DataFrame:
    """Labels whose parent links end at a root: id, derived_lineage, depth.

    Every row covers a run of labels and points to the one above it.  In each
    round a run is extended by the run above, so its length doubles and a
    lineage of any depth takes few rounds.  Labels under a parent that does
    not exist drop out; what still climbs after as many rounds as the deepest
    possible lineage needs is in a loop.
    """
    checkpoint_root(labels.sparkSession)
    runs = labels.checkpoint()
    for _ in range(runs.count().bit_length() + 1):
        open_runs = runs.where("up IS NOT NULL")
        if open_runs.isEmpty():
            break
        above = runs.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"),
                            F.col("derived_lineage").alias("_lineage"))
        extended = open_runs.join(above, "up").select(
            "id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            F.concat("_lineage", "derived_lineage").alias("derived_lineage"))
        runs = runs.where("up IS NULL").unionByName(extended).checkpoint()
    return runs.where("up IS NULL").drop("up")


def label_lineage_check(label_scheme: DataFrame) -> DataFrame:
    """Each label's lineage rebuilt from parent links and compared with the stored text.

    The lineage is NULL for labels in or under a loop of parent links, or
    under a parent that does not exist.
    """
    links = label_scheme.select("id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"))
    # Which labels reach a root is found without names, as those of a loop would never stop growing.
    rooted = _climb(links.withColumn("derived_lineage", F.array().cast("array<string>"))).select("id")
    named = links.join(rooted, "id", "left_semi").join(label_scheme.select("id", F.array("name").alias("derived_lineage")), "id")
    walked = _climb(named).withColumn("derived_lineage", F.when(
        ~F.exists("derived_lineage", F.isnull), F.array_join("derived_lineage", LINEAGE_SEPARATOR)))
    return (label_scheme.select("id", "name", "lineage_names")
            .join(walked, ["id"], "left")
            .select("id", "name", "lineage_names", "derived_lineage",
                    F.col("depth").cast("int").alias("depth"),
                    F.coalesce(F.col("derived_lineage") == F.col("lineage_names"),
                               F.lit(False)).alias("matches")))
