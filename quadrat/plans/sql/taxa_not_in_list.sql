-- Taxa seen with positive abundance that the life-history list lacks.
WITH cc AS (
WITH tt AS (
WITH mbs AS (
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species, stage,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, stage, max(total) AS maxn
  FROM ft GROUP BY campaignid, sample, family, genus, species, stage
)
SELECT m.* FROM m
WHERE maxn > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                           WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                             AND s.successful_count = 'Yes')
), c AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         maxn
  FROM mbs
)
SELECT campaignid, sample, family, genus, species, sum(maxn) AS total_maxn, count(*) AS n_stages
FROM c GROUP BY campaignid, sample, family, genus, species
), ab AS (
  SELECT * FROM tt WHERE family <> 'Unknown'
), samples AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples
  WHERE successful_count = 'Yes' AND sample IS NOT NULL
), taxa AS (
  SELECT DISTINCT campaignid, family, genus, species FROM ab
)
SELECT s.campaignid, s.sample, t.family, t.genus, t.species,
       concat_ws(' ', t.family, t.genus, t.species) AS scientific,
       coalesce(ab.total_maxn, 0) AS count
FROM samples s
JOIN taxa t ON t.campaignid = s.campaignid
LEFT JOIN ab ON ab.campaignid = s.campaignid AND ab.sample = s.sample AND ab.family = t.family
            AND ab.genus = t.genus AND ab.species = t.species
), cl AS (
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
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
), obs AS (
  SELECT 'count' AS source, campaignid, sample, family, genus, species FROM cc WHERE count > 0
  UNION ALL
  SELECT 'length', campaignid, sample, family, genus, species FROM cl WHERE number > 0
), r AS (
  SELECT o.source, o.campaignid, o.sample,
         coalesce(s.family_correct, o.family) AS family, coalesce(s.genus_correct, o.genus) AS genus,
         coalesce(s.species_correct, o.species) AS species
  FROM obs o LEFT JOIN syn s ON s.family = o.family AND s.genus = o.genus AND s.species = o.species
)
SELECT DISTINCT source, campaignid, sample, family, genus, species FROM r
WHERE NOT EXISTS (SELECT 1 FROM taxa_traits t WHERE t.family = r.family AND t.genus = r.genus AND t.species = r.species)
