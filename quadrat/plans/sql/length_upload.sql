-- Archive length upload: each stereo row of a length-successful deployment, cleaned, renamed and coded.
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
