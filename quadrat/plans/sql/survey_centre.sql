-- Mean deployment position of each campaign.
SELECT campaignid, avg(longitude_dd) AS mean_longitude, avg(latitude_dd) AS mean_latitude, count(*) AS n_rows
FROM survey_samples GROUP BY campaignid
