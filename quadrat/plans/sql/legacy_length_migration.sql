-- The oldest campaign's stereo lengths in the length upload form.
WITH syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
), r AS (
  SELECT l.campaignid, coalesce(l.opcode, l.sample) AS sample, coalesce(s.family_correct, l.family) AS family,
         coalesce(s.genus_correct, l.genus) AS genus, coalesce(s.species_correct, l.species) AS species,
         l.length_mm, l.range_mm
  FROM stereo_lengths l LEFT JOIN syn s ON s.family = l.family AND s.genus = l.genus AND s.species = l.species
  WHERE l.campaignid = '2014-12_Quenda-Reef_stereo-BRUVs'
), codes AS (
  SELECT DISTINCT family, genus, species, caab_code FROM taxa_traits
)
SELECT r.campaignid, r.sample, r.family, r.genus, r.species, r.length_mm, r.range_mm,
       1.0 AS precision_mm, 1.0 AS rms_mm, CAST(1 AS BIGINT) AS number, c.caab_code, 'AD' AS stage
FROM r LEFT JOIN codes c ON c.family = r.family AND c.genus = r.genus AND c.species = r.species
