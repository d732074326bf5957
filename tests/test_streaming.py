"""Streaming MaxN and length alerts: arrival in several files, and restart from a checkpoint."""

from __future__ import annotations

import os
import shutil
from quadrat.streaming import length_alerts
from tests.conftest import rows_of

C = "2024-04_Test_stereo-BRUVs"

# All annotations and measurements in these tests are made up for the tests.


def test_length_alerts_resume_without_repeats(spark, tmp_path):
    schema = ("campaignid string, opcode string, sample string, family string, genus string, "
              "species string, length_mm double, precision_mm double, range_mm double, rms_mm double")
    rows = [(C, "1", None, "F", "G", "s", 100.0, 1.0, 9000.0, 1.0),
            (C, None, "2", "F", "G", "s", 100.0, 11.0, 100.0, 25.0),
            (C, "3", None, "F", "G", "s", 0.0, 1.0, 100.0, float("nan")),
            (C, "4", None, "F", "G", "s", 100.0, 10.0, 8000.0, 20.0)]
    source, out, ckpt = tmp_path / "src", str(tmp_path / "alerts"), str(tmp_path / "ck")
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(str(source / "a"))
    st = spark.createDataFrame([], schema).schema
    length_alerts.run_length_alerts(spark, str(source / "a"), st, out, ckpt)
    length_alerts.run_length_alerts(spark, str(source / "a"), st, out, ckpt)
    got = rows_of(length_alerts.read_alerts(spark, out)
                  .select("sample", "over_rms", "over_range", "over_precision"))
    assert got == [("1", False, True, False), ("2", True, False, True)]
    flagged = rows_of(length_alerts.with_limit_flags(spark.createDataFrame(rows, schema))
                      .select("sample", "over_rms", "over_range", "over_precision"))
    assert flagged == [("1", False, True, False), ("2", True, False, True), ("3", False, False, True)]
