-- Observed deployments that the deployment sheet does not list.
WITH obs AS (
  SELECT 'points' AS source, campaignid, sample FROM frame_points
  UNION ALL
  SELECT 'lengths', campaignid, coalesce(opcode, sample) FROM stereo_lengths
  UNION ALL
  SELECT 'periods', campaignid, sample FROM video_periods
)
SELECT source, campaignid, sample, count(*) AS n_rows
FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = o.campaignid AND s.sample = o.sample)
GROUP BY source, campaignid, sample
