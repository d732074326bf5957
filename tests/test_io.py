"""Readers for export files with drifting headers, and upload writers that survive a reread."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from quadrat.plans import jobs, roundtrip, uploads
from quadrat.sources import exports
from tests.conftest import bag, rows_of


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_metadata_sheets_bind_by_name_and_skip_sidecars_and_copies(spark, tmp_path):
    # Made-up deployment sheets: two campaigns whose headers list the columns in different orders.
    write(tmp_path / "a" / "2021-03_Bay_BOSS_Metadata.csv",
          'sample,latitude_dd,longitude_dd,depth_m,comment\n1,-33.1,115.2,12.5,"a, b"\n2,-33.2,115.3,N/A,x\n')
    write(tmp_path / "a" / "2024-04_Bay_stereo-BRUVs_Metadata.csv",
          "opcode,depth_m,longitude_dd,latitude_dd\n7,30,115.9,-33.9\n")
    write(tmp_path / "b" / "2021-03_Bay_BOSS_Metadata.csv", "sample,depth_m\n99,1\n")
    write(tmp_path / "a" / "2021-03_Bay_BOSS_Info.txt", "note\nnothing\n")
    df = exports.read_metadata(spark, str(tmp_path))
    got = rows_of(df.select("campaignid", "sample", "latitude_dd", "longitude_dd", "depth_m", "comment"))
    assert got == [("2021-03_Bay_BOSS", "1", -33.1, 115.2, 12.5, "a, b"),
                   ("2021-03_Bay_BOSS", "2", -33.2, 115.3, None, "x"),
                   ("2024-04_Bay_stereo-BRUVs", "7", -33.9, 115.9, 30.0, None)]


def test_lengths_and_3d_points_stack_with_header_only_files(spark, tmp_path):
    # Made-up measurement exports; one campaign exports only a header.
    write(tmp_path / "2024-04_Bay_stereo-BRUVs_Lengths.txt",
          "OpCode\tPeriod\tLength\tPrecision\tRMS\tRange\tFamily\tGenus\tSpecies\tNumber\tStage\n"
          "7\tP1\t250.5\t3.1\t4.2\t2100\tLabridae\tCoris\tauricularis\t1\tAD\n")
    write(tmp_path / "2024-04_Bay_stereo-BRUVs_3DPoints.txt",
          "OpCode\tPeriod\tRMS\tRange\tFamily\tGenus\tSpecies\tNumber\tStage\n")
    write(tmp_path / "2021-03_Bay_BOSS_3DPoints.txt",
          "OpCode\tPeriod\tRMS\tRange\tFamily\tGenus\tSpecies\tNumber\tStage\n"
          "3\t3\t5.0\t900\tSparidae\tChrysophrys\tauratus\t2\tJ\n")
    df = exports.read_lengths(spark, str(tmp_path))
    got = rows_of(df.select("campaignid", "opcode", "kind", "length_mm", "rms_mm", "number"))
    assert got == [("2021-03_Bay_BOSS", "3", "point3d", None, 5.0, 2),
                   ("2024-04_Bay_stereo-BRUVs", "7", "length", 250.5, 4.2, 1)]


def test_label_export_aliases(spark, tmp_path):
    write(tmp_path / "labels.csv",
          "point.media.deployment.campaign.name,point.media.deployment.key,label.uuid,label.lineage_names\n"
          "C1,S1,u1,Biota > Kelp\n")
    df = exports.read_label_export(spark, str(tmp_path / "labels.csv"))
    assert rows_of(df.select("campaignid", "sample", "label_uuid", "label_lineage_names")) == \
        [("C1", "S1", "u1", "Biota > Kelp")]


def test_headers_are_found_without_reading_the_rows_below(spark, tmp_path):
    # Made-up annotations, deliberately cut off in the middle: whoever reads on past the start fails.
    rows = "".join(f"{hash((7, n))}\t{n}\n" for n in range(200_000))
    whole = gzip.compress(f"OpCode\tFrame\n{rows}".encode())
    cut, empty = tmp_path / "2024-04_Bay_stereo-BRUVs_Points.txt.gz", tmp_path / "2021-03_Bay_BOSS_Points.txt"
    cut.write_bytes(whole[: len(whole) // 2])
    empty.write_text("")
    got = exports.read_headers(spark, [str(cut), str(empty)], exports.TAB_READ_OPTIONS)
    assert got == {str(cut): ("OpCode", "Frame"), str(empty): ()}


def test_upload_round_trip_keeps_rows_nulls_and_headers(spark, tmp_path):
    # Made-up upload rows with quotes, commas, a padded id and non-ASCII text.
    df = spark.createDataFrame(
        [("2024-04_Bay_BOSS", " 1", "Labridae", None, 2.0, 'say "hi", ok'),
         ("2024-04_Bay_BOSS", " 1", "Labridae", None, 2.0, 'say "hi", ok'),
         ("2024-04_Bay_stereo-BRUVs", "2", "Sparidae", "x", None, "ünïcode\nline")],
        "campaignid string, sample string, family string, genus string, count double, comment string")
    empty = df.where(F.lit(False))
    out = rows_of(roundtrip.upload_round_trip(spark, {"count": df, "empty": empty}, str(tmp_path)))
    assert out == [("count", 3, 3, True, 0, 0), ("empty", 0, 0, True, 0, 0)]


def test_equal_tables_are_not_compared_row_by_row(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([("a", None, 1.5), (None, "a", -0.0), (None, "a", -0.0)], "x string, y string, z double")

    def refuse(*_):
        raise AssertionError("rows compared one by one")
    monkeypatch.setattr(type(df), "exceptAll", refuse)
    assert rows_of(roundtrip.stage_and_reload(spark, {"t": df}, str(tmp_path / "staged"))) == [("t", 3, 3, 0, 0)]
    assert rows_of(roundtrip.upload_round_trip(spark, {"t": df}, str(tmp_path / "upload"))) == [("t", 3, 3, True, 0, 0)]


def test_rows_changed_on_the_way_are_counted(spark, tmp_path):
    # Made-up rows: the text NA comes back as NULL, a value moves to another column, a repeated row gets lost.
    df = spark.createDataFrame([("NA", "b"), ("c", None), ("d", "d"), ("d", "d")], "x string, y string")
    assert rows_of(roundtrip.upload_round_trip(spark, {"t": df}, str(tmp_path / "upload"))) == [("t", 4, 4, True, 1, 1)]
    damaged = spark.createDataFrame([("NA", "b"), (None, "c"), ("d", "d")], "x string, y string")
    found = roundtrip._write_and_compare(df, lambda out: out.write.parquet(str(tmp_path / "kept")), lambda: damaged)
    assert found == (4, 3, 2, 1)


def test_per_method_and_per_campaign_writers(spark, tmp_path):
    df = spark.createDataFrame(
        [("2024-04_Bay_BOSS", "1", 3.0), ("2024-04_Bay_stereo-BRUVs", "2", 4.0),
         ("2021-03_Bay_BOSS", "5", 1.0)],
        "campaignid string, sample string, count double")
    written = exports.write_per_method(df, str(tmp_path / "up"), "bay", "count")
    boss = spark.read.options(header="true").csv(written["BOSS"])
    assert boss.columns == ["campaignid", "period", "count"] and boss.count() == 2
    exports.write_per_campaign(df, str(tmp_path / "pc"), "benthos-count")
    changed = df.where(F.col("sample") == "1").withColumn("count", F.lit(9.0))
    back = exports.write_per_campaign(changed, str(tmp_path / "pc"), "benthos-count")
    assert {r["sample"]: r["count"] for r in back.collect()} == {"1": 9.0, "2": 4.0, "5": 1.0}
    # A campaign that the run covers but has no rows for loses its old ones.
    covered = df.where(F.col("sample") != "5").select("campaignid")
    back = exports.write_per_campaign(changed, str(tmp_path / "pc"), "benthos-count", covered)
    assert {r["sample"]: r["count"] for r in back.collect()} == {"1": 9.0, "5": 1.0}


def test_points_and_periods_exports_are_typed_and_renamed(spark, tmp_path):
    # Made-up annotation exports with the annotation tool's header spellings.
    write(tmp_path / "2024-04_Bay_stereo-BRUVs_Points.txt",
          "OpCode\tFilename\tFrame\tPeriod\tPeriodTime\tFamily\tGenus\tSpecies\tNumber\tStage\n"
          "7\ta.mp4\t120\tP1\t1.5\tLabridae\tCoris\tsp1\t 3 \tAD\n"
          "7\ta.mp4\t121\tNA\t1.6\tLabridae\tCoris\tauricularis\t12f\tJ\n")
    write(tmp_path / "2021-03_Bay_BOSS_Points.txt",
          "Period\tFrame\tFilename\tPeriodTime\tFamily\tGenus\tSpecies\tNumber\tStage\n"
          "BD-1\t5\tb.mp4\t0.2\tSparidae\tChrysophrys\tauratus\t2\tAD \n")
    points = exports.read_points(spark, str(tmp_path))
    got = rows_of(points.select("campaignid", "sample", "period", "frame", "periodtime", "species",
                                "number", "stage"))
    assert got == bag([("2021-03_Bay_BOSS", "BD-1", "BD-1", 5, 0.2, "auratus", "2", "AD "),
                       ("2024-04_Bay_stereo-BRUVs", "7", "P1", 120, 1.5, "sp1", " 3 ", "AD"),
                       ("2024-04_Bay_stereo-BRUVs", "7", "NA", 121, 1.6, "auricularis", "12f", "J")])
    write(tmp_path / "p" / "2024-04_Bay_stereo-BRUVs_Period.txt",
          "OpCode\tPeriodIndex\tPeriod\tTimeStart\tTimeEnd\tHasEnd\n7\t1\tP1\t10.0\t70.5\t1\n8\t1\tP1\t3.0\t\t0\n")
    write(tmp_path / "p" / "2021-03_Bay_BOSS_Period.txt",
          "OpCode\tPeriod\tHasEnd\tTimeEnd\tTimeStart\tPeriodIndex\nBD-1\tBD-1\t1\t3.4\t0.1\t1\n")
    periods = exports.read_periods(spark, str(tmp_path / "p"))
    got = rows_of(periods.select("campaignid", "sample", "period_index", "time_start", "time_end", "has_end"))
    assert got == [("2021-03_Bay_BOSS", "BD-1", 1, 0.1, 3.4, 1),
                   ("2024-04_Bay_stereo-BRUVs", "7", 1, 10.0, 70.5, 1),
                   ("2024-04_Bay_stereo-BRUVs", "8", 1, 3.0, None, 0)]
    assert dict(periods.dtypes)["has_end"] == "int"


def test_ingest_job_writes_seabed_points_of_both_layers(spark, tmp_path):
    # Made-up label exports, one a layer.
    head = "point.id,point.media.deployment.campaign.name,point.media.deployment.key,label.uuid,label.lineage_names\n"
    write(tmp_path / "a.csv", head + "1,C1,S1,u1,Biota > Kelp\n")
    write(tmp_path / "b.csv", head + "2,C1,S1,u2,Relief > 1\n")
    (tmp_path / "raw").mkdir()
    jobs.ingest_exports(spark, str(tmp_path / "raw"), str(tmp_path / "tables"), [("habitat", str(tmp_path / "a.csv")), ("relief", str(tmp_path / "b.csv"))])
    points = spark.read.parquet(str(tmp_path / "tables" / "seabed_points.parquet"))
    assert rows_of(points.select("point_id", "campaignid", "sample", "label_uuid", "relief_annotated")) == [(1, "C1", "S1", "u1", "no"), (2, "C1", "S1", "u2", "yes")]


def test_ingest_job_reads_both_methods_into_survey_tables(spark, tmp_path):
    # Made-up rows under the annotation tool's own headers; one recording holds two drop-camera deployments.
    raw, boss, bruv = tmp_path / "raw", "2021-03_Bay_BOSS", "2024-04_Bay_stereo-BRUVs"
    sheet = "sample,latitude_dd,longitude_dd,depth_m,successful_count,successful_length\n"
    write(raw / f"{boss}_metadata.csv", sheet + "60,-33.1,115.2,12f,Yes,Yes\n61,-33.2,115.3,9,Yes,Yes\n")
    write(raw / f"Office copy - {boss}_metadata.csv", sheet + "62,-33.1,115.2,1,Yes,Yes\n")
    write(raw / f"{bruv}_Metadata.csv", sheet.replace("sample", "opcode") + "7,-33.9,115.9,30,Yes,Yes\n")
    points = "OpCode\tFilename\tFrame\tTime\tPeriod\tPeriodTime\tFamily\tGenus\tSpecies\tNumber\tStage\tComment\n"
    write(raw / f"{boss}_Points.txt", points + "rec1\ta.mp4\t5\t1\t60\t0.1\tLabridae\tCoris\tauricularis\t2\tAD\t\n"
          "rec1\ta.mp4\t9\t2\t61\t0.1\tLabridae\tCoris\tauricularis\t3\tAD\t\n")
    write(raw / f"{bruv}_Points.txt", points + "7\tb.mp4\t5\t1\tP1\t0.1\tLabridae\tCoris\tauricularis\t4\tAD\t\n")
    lengths = "OpCode\tFilenameLeft\tFrameLeft\tPeriod\tPeriodTime\tLength\tPrecision\tRMS\tRange\tFamily\tGenus\tSpecies\tNumber\tStage\tActivity\tComment\n"
    write(raw / f"{boss}_Lengths.txt", lengths + "rec1\ta.mp4\t5\t60\t0.1\t12f\t1\t2\t3\tLabridae\tCoris\tauricularis\t1\tAD\t\t\n")
    write(raw / f"{bruv}_Lengths.txt", lengths)
    write(raw / f"{boss}_Period.txt", "OpCode\tPeriodIndex\tPeriod\tTimeStart\tTimeEnd\tHasEnd\nrec1\t0\t60\t14.1\t17.1\t1\nrec1\t1\t61\t20\t23\t1\n")
    report = {(r.output, r.part): r.n for r in jobs.ingest_exports(spark, str(raw), str(tmp_path / "tables")).collect()}
    assert report == {("survey_samples", boss): 2, ("survey_samples", bruv): 1, ("frame_points", boss): 2,
                      ("frame_points", bruv): 1, ("stereo_lengths", boss): 1, ("video_periods", boss): 2}
    t = {name: spark.read.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
         for name in ("survey_samples", "frame_points", "stereo_lengths", "video_periods")}
    assert rows_of(t["survey_samples"].select("sample", "depth_m")) == [("60", None), ("61", 9.0), ("7", 30.0)]
    assert rows_of(t["video_periods"].select("sample", "period")) == [("60", "60"), ("61", "61")]
    no_names = spark.createDataFrame([], "family string, genus string, species string, family_correct string, genus_correct string, species_correct string")
    no_traits = spark.createDataFrame([], "family string, genus string, species string, caab_code string")
    count = uploads.count_upload_parts(t["frame_points"], t["survey_samples"], no_names, no_traits)[0]
    assert rows_of(count.select("campaignid", "sample", "count")) == [(boss, "60", 2.0), (boss, "61", 3.0), (bruv, "7", 4.0)]
    length = uploads.length_upload_parts(t["stereo_lengths"], t["survey_samples"], no_names, no_traits)[0]
    assert length.count() == 1


def test_campaigns_of_other_methods_are_written_too(spark, tmp_path):
    df = spark.createDataFrame([("2024-04_Bay_BOSS", "1"), ("2024-04_Bay_ROV", "2"), (None, "3")], "campaignid string, sample string")
    written = exports.write_per_method(df, str(tmp_path), "bay", "count")
    assert rows_of(spark.read.options(header="true").csv(written["other"]).select("sample")) == [("2",), ("3",)]
