-- Largest frame total per sample, taxon and stage, for count-successful deployments.
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species, stage,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, stage, max(total) AS maxn
  FROM ft GROUP BY campaignid, sample, family, genus, species, stage
)
SELECT m.* FROM m
WHERE maxn > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                           WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                             AND s.successful_count = 'Yes')
