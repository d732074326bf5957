-- Plausible length range of each listed taxon: 15 and 85 percent of its maximum.
SELECT family, genus, species, caab_code, length_max_mm,
       0.15 * length_max_mm AS min_length_mm, 0.85 * length_max_mm AS max_length_mm
FROM taxa_traits WHERE length_max_mm IS NOT NULL
