-- Stereo rows breaking the RMS, range or precision limit; NULL or NaN operands break nothing.
WITH f AS (
  SELECT campaignid, coalesce(opcode, sample) AS sample, family, genus, species,
         CASE WHEN isnan(length_mm) THEN NULL ELSE length_mm END AS len,
         length_mm,
         CASE WHEN isnan(rms_mm) THEN NULL ELSE rms_mm END AS rms,
         CASE WHEN isnan(range_mm) THEN NULL ELSE range_mm END AS rng,
         CASE WHEN isnan(precision_mm) THEN NULL ELSE precision_mm END AS prec
  FROM stereo_lengths
), a AS (
  SELECT *, coalesce(rms > 20, false) AS over_rms, coalesce(rng > 8000, false) AS over_range,
         coalesce(CASE WHEN len = 0 THEN prec > 0 ELSE prec / len * 100 > 10 END, false) AS over_precision
  FROM f
)
SELECT campaignid, sample, family, genus, species, length_mm, over_rms, over_range, over_precision
FROM a WHERE over_rms OR over_range OR over_precision
