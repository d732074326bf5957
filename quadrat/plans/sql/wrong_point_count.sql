-- Deployments whose annotated habitat or relief points differ from 20 per successful view.
WITH pts AS (
  SELECT CASE WHEN relief_annotated IN ('yes', 'Yes') THEN 'relief' ELSE 'habitat' END AS layer,
         campaignid, sample
  FROM seabed_points WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No', 'yes', 'Yes')
), n AS (
  SELECT layer, campaignid, sample, count(*) AS points_annotated FROM pts GROUP BY layer, campaignid, sample
), flags AS (
  SELECT DISTINCT campaignid, sample, successful_habitat_forward, successful_habitat_backward,
         CASE WHEN successful_habitat_forward = 'Yes' AND successful_habitat_backward = 'Yes' THEN 40
              WHEN (successful_habitat_forward = 'Yes' AND successful_habitat_backward = 'No')
                OR (successful_habitat_forward = 'No' AND successful_habitat_backward = 'Yes') THEN 20
              WHEN successful_habitat_forward = 'No' AND successful_habitat_backward = 'No' THEN 0 END AS expected
  FROM survey_samples
)
SELECT n.layer, n.campaignid, n.sample, f.successful_habitat_forward, f.successful_habitat_backward,
       n.points_annotated, CAST(f.expected AS BIGINT) AS expected
FROM n JOIN flags f ON f.campaignid = n.campaignid AND f.sample = n.sample
WHERE f.expected IS NOT NULL AND f.expected <> n.points_annotated
