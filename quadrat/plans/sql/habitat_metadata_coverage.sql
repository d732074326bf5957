-- Habitat or relief deployments missing from the sheet, and sheet deployments without points.
WITH pts AS (
  SELECT DISTINCT CASE WHEN relief_annotated IN ('yes', 'Yes') THEN 'relief' ELSE 'habitat' END AS layer,
         campaignid, sample
  FROM seabed_points WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No', 'yes', 'Yes')
), sheet AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples WHERE sample IS NOT NULL
), layers AS (
  SELECT 'habitat' AS layer UNION ALL SELECT 'relief'
)
SELECT p.layer, 'no_metadata' AS side, p.campaignid, p.sample FROM pts p
WHERE NOT EXISTS (SELECT 1 FROM sheet s WHERE s.campaignid = p.campaignid AND s.sample = p.sample)
UNION ALL
SELECT l.layer, 'no_points', s.campaignid, s.sample FROM sheet s, layers l
WHERE NOT EXISTS (SELECT 1 FROM pts p WHERE p.layer = l.layer AND p.campaignid = s.campaignid AND p.sample = s.sample)
