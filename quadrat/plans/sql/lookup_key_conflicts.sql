-- Lookup keys that occur more than once.
WITH k AS (
  SELECT 'taxa_traits' AS lookup, concat_ws(' ', family, genus, species) AS key_value FROM taxa_traits
  UNION ALL
  SELECT 'taxon_synonyms', concat_ws(' ', family, genus, species) FROM taxon_synonyms
  UNION ALL
  SELECT 'label_scheme', caab_code FROM label_scheme WHERE caab_code IS NOT NULL
)
SELECT lookup, key_value, count(*) AS n_rows FROM k GROUP BY lookup, key_value HAVING count(*) > 1
