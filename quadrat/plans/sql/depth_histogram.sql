-- Deployments per 5 m depth bin, bins centred on multiples of 5 and closed on the right.
SELECT 5 * ceil(depth_m / 5 - 0.5) AS depth_bin, count(*) AS n_samples
FROM survey_samples WHERE depth_m IS NOT NULL
GROUP BY 5 * ceil(depth_m / 5 - 0.5)
