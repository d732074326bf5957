-- The oldest campaign's habitat points of deployments its first sheet knows.
SELECT p.* FROM seabed_points p
WHERE p.campaignid = '2014-12_Quenda-Reef_stereo-BRUVs'
  AND EXISTS (SELECT 1 FROM legacy_samples s WHERE s.campaignid = p.campaignid AND s.sample = p.sample)
