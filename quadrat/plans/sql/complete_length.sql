-- One row per measured fish, plus a zero row for each campaign taxon a length-successful deployment did not measure.
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS sample, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, range_mm, rms_mm, precision_mm
  FROM stereo_lengths
), ok AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples
  WHERE successful_length = 'Yes' AND sample IS NOT NULL
), kept AS (
  SELECT l.campaignid, l.sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, range_mm, rms_mm, precision_mm
  FROM l JOIN ok ON ok.campaignid = l.campaignid AND ok.sample = l.sample
), k2 AS (
  SELECT * FROM kept WHERE family <> 'Unknown'
), copies AS (
  SELECT campaignid, sample, family, genus, species, CAST(1 AS BIGINT) AS number,
         length_mm, range_mm, rms_mm, precision_mm
  FROM k2, range(CASE WHEN k2.number > 0 THEN k2.number ELSE 0 END) r
), taxa AS (
  SELECT DISTINCT campaignid, family, genus, species FROM k2
)
SELECT * FROM copies
UNION ALL
SELECT ok.campaignid, ok.sample, t.family, t.genus, t.species, CAST(0 AS BIGINT),
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM ok JOIN taxa t ON t.campaignid = ok.campaignid
WHERE NOT EXISTS (SELECT 1 FROM copies c WHERE c.campaignid = ok.campaignid AND c.sample = ok.sample
                  AND c.family = t.family AND c.genus = t.genus AND c.species = t.species)
