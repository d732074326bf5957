-- Deployments per campaign, all and successful, with a grand total row.
WITH c AS (
  SELECT campaignid, count(*) AS n_samples,
         count(*) FILTER (WHERE successful_count = 'Yes') AS n_count_successful,
         count(*) FILTER (WHERE successful_length = 'Yes') AS n_length_successful
  FROM survey_samples GROUP BY campaignid
)
SELECT * FROM c
UNION ALL
SELECT NULL, sum(n_samples), sum(n_count_successful), sum(n_length_successful) FROM c
