-- Distinct cleaned taxa of the frame annotations, their spread over samples and whether they are listed.
WITH p AS (
  SELECT campaignid, sample, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species
  FROM frame_points
), c AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species
  FROM p
), t AS (
  SELECT family, genus, species,
         count(DISTINCT (campaignid, sample)) FILTER (WHERE sample IS NOT NULL) AS n_samples
  FROM c WHERE family <> 'Unknown' GROUP BY family, genus, species
)
SELECT family, genus, species, concat_ws(' ', family, genus, species) AS scientific, n_samples,
       EXISTS (SELECT 1 FROM taxa_traits tr WHERE tr.family = t.family AND tr.genus = t.genus
               AND tr.species = t.species) AS listed
FROM t
