-- The oldest campaign's abundance table in the count upload form.
WITH syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
), r AS (
  SELECT m.campaignid, m.sample, coalesce(s.family_correct, m.family) AS family,
         coalesce(s.genus_correct, m.genus) AS genus, coalesce(s.species_correct, m.species) AS species, m.maxn
  FROM legacy_maxn m LEFT JOIN syn s ON s.family = m.family AND s.genus = m.genus AND s.species = m.species
  WHERE m.maxn > 0
), g AS (
  SELECT campaignid, sample, family, genus, species, max(maxn) AS count FROM r GROUP BY campaignid, sample, family, genus, species
), codes AS (
  SELECT DISTINCT family, genus, species, caab_code FROM taxa_traits
)
SELECT g.campaignid, g.sample, g.family, g.genus, g.species, g.count, c.caab_code, 'AD' AS stage
FROM g JOIN codes c ON c.family = g.family AND c.genus = g.genus AND c.species = g.species
