-- Frame annotations without a usable count.
SELECT campaignid, sample, filename, period, periodtime, frame, family, genus, species, number, stage, comment
FROM frame_points WHERE number IS NULL OR number IN ('NA', '0', '', ' ')
