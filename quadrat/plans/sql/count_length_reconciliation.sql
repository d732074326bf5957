-- Count against length totals per sample, taxon and stage in length-successful deployments.
WITH cu AS (
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, max(total) AS count
  FROM ft GROUP BY campaignid, sample, family, genus, species
), gated AS (
  SELECT m.* FROM m
  WHERE count > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                              WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                                AND s.successful_count = 'Yes')
), cleaned AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         count
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, sample, family, genus, species, count, 'AD' AS stage,
       concat_ws(' ', family, genus, species) AS scientific, caab_code
FROM coded
), lu AS (
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS opcode, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM stereo_lengths
), gated AS (
  SELECT l.* FROM l
  WHERE EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = l.campaignid
                AND s.sample = l.opcode AND s.successful_length = 'Yes')
), cleaned AS (
  SELECT campaignid, opcode,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, opcode, caab_code, number AS count, family, genus, species,
       CASE WHEN isnan(length_mm) THEN NULL ELSE length_mm END AS length_mm,
       CASE WHEN isnan(precision_mm) THEN NULL ELSE precision_mm END AS precision_mm,
       CASE WHEN isnan(range_mm) THEN NULL ELSE range_mm END AS range_mm,
       CASE WHEN isnan(rms_mm) THEN NULL ELSE rms_mm END AS rms_mm,
       'AD' AS stage
FROM coded
), c AS (
  SELECT campaignid, sample, family, genus, species, stage, sum(count) AS maxn_total FROM cu GROUP BY ALL
), l AS (
  SELECT campaignid, opcode AS sample, family, genus, species, stage,
         CASE WHEN count(count) = count(*) THEN sum(count) END AS n_lengths,
         sum(count) AS length_count_total
  FROM lu GROUP BY campaignid, opcode, family, genus, species, stage
), j AS (
  SELECT coalesce(c.campaignid, l.campaignid) AS campaignid, coalesce(c.sample, l.sample) AS sample,
         coalesce(c.family, l.family) AS family, coalesce(c.genus, l.genus) AS genus,
         coalesce(c.species, l.species) AS species, coalesce(c.stage, l.stage) AS stage,
         coalesce(c.maxn_total, 0) AS maxn_total,
         CAST(coalesce(l.n_lengths, 0) AS BIGINT) AS n_lengths,
         CAST(coalesce(l.length_count_total, 0) AS BIGINT) AS length_count_total
  FROM c FULL JOIN l
    ON c.campaignid IS NOT DISTINCT FROM l.campaignid AND c.sample IS NOT DISTINCT FROM l.sample
   AND c.family IS NOT DISTINCT FROM l.family AND c.genus IS NOT DISTINCT FROM l.genus
   AND c.species IS NOT DISTINCT FROM l.species AND c.stage IS NOT DISTINCT FROM l.stage
)
SELECT campaignid, sample, family, genus, species, stage, maxn_total, n_lengths, length_count_total,
       n_lengths - maxn_total AS excess_lengths, length_count_total - maxn_total AS excess_count
FROM j
WHERE (n_lengths - maxn_total <> 0 OR length_count_total - maxn_total <> 0)
  AND EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = j.campaignid AND s.sample = j.sample
              AND s.successful_length = 'Yes')
