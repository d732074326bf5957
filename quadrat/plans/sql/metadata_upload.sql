-- Every deployment sheet row in the archive's metadata form.
SELECT campaignid, sample, latitude_dd, longitude_dd, date_time, site, location, status, depth_m,
       observer_count, observer_length, successful_count, successful_length,
       successful_habitat_forward, successful_habitat_backward
FROM survey_samples
