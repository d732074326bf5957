-- Periods opened but never closed.
SELECT campaignid, sample, period_index, period, time_start, time_end
FROM video_periods WHERE has_end = 0
