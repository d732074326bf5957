-- Sheet deployments with no frame annotation, with their success flags.
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM frame_points p WHERE p.campaignid = s.campaignid AND p.sample = s.sample)
