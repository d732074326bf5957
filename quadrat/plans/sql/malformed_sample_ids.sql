-- Sheet rows whose sample id is missing, empty or padded with white space.
SELECT campaignid, sample,
       CASE WHEN sample IS NULL THEN 'null' WHEN sample = '' THEN 'empty' ELSE 'padded' END AS reason
FROM survey_samples
WHERE sample IS NULL OR sample = '' OR regexp_matches(sample, '^\s|\s$')
