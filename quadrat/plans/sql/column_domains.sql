-- Distinct values and their frequencies of the sheet's audit columns.
SELECT 'campaignid' AS column_name, CAST(campaignid AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY campaignid
UNION ALL
SELECT 'location' AS column_name, CAST(location AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY location
UNION ALL
SELECT 'site' AS column_name, CAST(site AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY site
UNION ALL
SELECT 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY status
UNION ALL
SELECT 'observer_count' AS column_name, CAST(observer_count AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY observer_count
UNION ALL
SELECT 'observer_length' AS column_name, CAST(observer_length AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY observer_length
UNION ALL
SELECT 'successful_count' AS column_name, CAST(successful_count AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY successful_count
UNION ALL
SELECT 'successful_length' AS column_name, CAST(successful_length AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY successful_length
UNION ALL
SELECT 'successful_habitat_forward' AS column_name, CAST(successful_habitat_forward AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY successful_habitat_forward
UNION ALL
SELECT 'successful_habitat_backward' AS column_name, CAST(successful_habitat_backward AS VARCHAR) AS value, count(*) AS n_rows FROM survey_samples GROUP BY successful_habitat_backward
