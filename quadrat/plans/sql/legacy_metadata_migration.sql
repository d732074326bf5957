-- The oldest campaign's first deployment sheet in the current metadata form.
WITH t AS (
  SELECT *, CASE WHEN length(time) = 5 THEN time || ':00' ELSE time END AS t6 FROM legacy_samples
)
SELECT campaignid, sample, latitude AS latitude_dd, longitude AS longitude_dd,
       coalesce(date, 'NA') || 'T' || coalesce(t6, 'NA') || '+08:00' AS date_time,
       CASE WHEN depth = 'N/A' THEN 0.0 ELSE TRY_CAST(depth AS DOUBLE) END AS depth_m,
       CASE WHEN observer IS NULL AND successful_count = 'Yes' THEN 'Unknown' ELSE observer END AS observer_count,
       'Unknown' AS observer_length, location, site, status, successful_count, successful_length
FROM t
