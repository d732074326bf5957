-- Periods whose rounded duration (halves to even) is not the method's standard length.
WITH d AS (
  SELECT DISTINCT campaignid, sample, period, time_start, time_end, has_end FROM video_periods
), m AS (
  SELECT *, round_even(time_end - time_start, 0) AS period_minutes,
         CASE WHEN campaignid LIKE '%stereo-BRUVs%' THEN 60
              WHEN campaignid LIKE '%BOSS%' THEN 3 END AS expected
  FROM d
)
SELECT campaignid, sample, period, time_start, time_end, has_end, period_minutes
FROM m WHERE period_minutes IS NULL OR period_minutes IS DISTINCT FROM expected
