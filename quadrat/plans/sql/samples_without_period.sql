-- Sheet deployments with no annotated video period.
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM video_periods v WHERE v.campaignid = s.campaignid AND v.sample = s.sample)
