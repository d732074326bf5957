-- Individuals per annotated frame, taxon and stage; one unreadable count voids the total.
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
)
SELECT campaignid, sample, filename, periodtime, frame, family, genus, species, stage,
       CASE WHEN count(n) = count(*) THEN sum(n) END AS total,
       count(*) AS n_rows
FROM p
GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
