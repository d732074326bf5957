-- The frame holding each sample's taxon-and-stage peak, first frame on ties.
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species, stage, filename, periodtime, frame,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY campaignid, sample, family, genus, species, stage
           ORDER BY total DESC, filename ASC NULLS LAST, periodtime ASC NULLS LAST,
                    frame ASC NULLS LAST) AS rn
  FROM ft WHERE total IS NOT NULL
)
SELECT campaignid, sample, family, genus, species, stage, filename, periodtime, frame,
       total AS maxn
FROM ranked WHERE rn = 1
