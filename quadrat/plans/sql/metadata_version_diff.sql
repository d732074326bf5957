-- Deployments present in only one of two versions of the oldest campaign's sheet.
WITH o AS (SELECT DISTINCT sample FROM legacy_samples WHERE sample IS NOT NULL),
     n AS (SELECT DISTINCT sample FROM survey_samples WHERE campaignid = '2014-12_Quenda-Reef_stereo-BRUVs' AND sample IS NOT NULL)
SELECT sample, 'old' AS only_in FROM o WHERE sample NOT IN (SELECT sample FROM n)
UNION ALL
SELECT sample, 'new' FROM n WHERE sample NOT IN (SELECT sample FROM o)
