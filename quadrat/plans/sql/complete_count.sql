-- Every count-successful deployment crossed with its campaign's taxa, MaxN or 0.
WITH tt AS (
WITH mbs AS (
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
), c AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         maxn
  FROM mbs
)
SELECT campaignid, sample, family, genus, species, sum(maxn) AS total_maxn, count(*) AS n_stages
FROM c GROUP BY campaignid, sample, family, genus, species
), ab AS (
  SELECT * FROM tt WHERE family <> 'Unknown'
), samples AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples
  WHERE successful_count = 'Yes' AND sample IS NOT NULL
), taxa AS (
  SELECT DISTINCT campaignid, family, genus, species FROM ab
)
SELECT s.campaignid, s.sample, t.family, t.genus, t.species,
       concat_ws(' ', t.family, t.genus, t.species) AS scientific,
       coalesce(ab.total_maxn, 0) AS count
FROM samples s
JOIN taxa t ON t.campaignid = s.campaignid
LEFT JOIN ab ON ab.campaignid = s.campaignid AND ab.sample = s.sample AND ab.family = t.family
            AND ab.genus = t.genus AND ab.species = t.species
