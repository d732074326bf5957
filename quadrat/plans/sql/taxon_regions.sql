-- One row per listed taxon and each distinct region it is recorded in.
SELECT DISTINCT family, genus, species, caab_code, r AS marine_region
FROM (SELECT family, genus, species, caab_code, unnest(marine_region) AS r FROM taxa_traits)
WHERE r IS NOT NULL
