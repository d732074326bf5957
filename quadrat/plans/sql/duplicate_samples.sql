-- Deployments entered more than once on the sheet.
SELECT campaignid, sample, count(*) AS n
FROM survey_samples GROUP BY campaignid, sample HAVING count(*) > 1
