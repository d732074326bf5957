-- Sheet deployments with no stereo measurement or 3D point, with their success flags.
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stereo_lengths l
                  WHERE l.campaignid = s.campaignid AND coalesce(l.opcode, l.sample) = s.sample)
