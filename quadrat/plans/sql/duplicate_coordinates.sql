-- Sheet rows sharing an exact position with another row.
SELECT campaignid, sample, latitude_dd, longitude_dd, n_at_position
FROM (SELECT *, count(*) OVER (PARTITION BY latitude_dd, longitude_dd) AS n_at_position
      FROM survey_samples WHERE latitude_dd IS NOT NULL AND longitude_dd IS NOT NULL)
WHERE n_at_position > 1
