-- Richness and abundance per deployment beside reef share and relief.
WITH sr AS (
WITH cc AS (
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
), samples AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples
  WHERE successful_count = 'Yes' AND sample IS NOT NULL
)
SELECT s.campaignid, s.sample, count(*) FILTER (WHERE cc.count > 0) AS n_taxa,
       coalesce(sum(cc.count), 0) AS total_abundance
FROM samples s LEFT JOIN cc ON cc.campaignid = s.campaignid AND cc.sample = s.sample
GROUP BY s.campaignid, s.sample
), hc AS (
WITH b AS (
WITH r AS (
WITH coded AS (
  SELECT p.point_id, p.campaignid, p.sample, p.view, p.relief_annotated, p.label_lineage_names,
         CASE WHEN p.label_lineage_names IN ('Unscorable', '3 Field of View > Open') THEN '00000001'
              ELSE ls.caab_code END AS caab_code
  FROM seabed_points p LEFT JOIN label_scheme ls ON ls.uuid = p.label_uuid
)
SELECT c.*, b.level_1, b.level_2, b.level_3, b.level_4, b.level_5, b.level_6, b.level_7, b.level_8,
       b.family, b.genus, b.species
FROM coded c LEFT JOIN benthic_classes b ON b.caab_code = c.caab_code
)
SELECT campaignid, sample, caab_code, level_1, level_2, level_3, level_4, level_5, level_6, level_7, level_8, family, genus, species, count(*) AS count
FROM r WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No')
GROUP BY campaignid, sample, caab_code, level_1, level_2, level_3, level_4, level_5, level_6, level_7, level_8, family, genus, species
), c AS (
  SELECT campaignid, sample, count,
         CASE WHEN level_2 IN ('Macroalgae', 'Seagrasses') THEN level_2
              WHEN level_3 IN ('Consolidated (hard)', 'Unconsolidated (soft)') THEN level_3
              WHEN level_2 IN ('Sponges', 'Sessile invertebrates', 'Bryozoa', 'Cnidaria', 'Ascidians', 'Echinoderms')
                THEN 'Sessile invertebrates'
              WHEN level_2 IN ('Unscorable', 'Fishes') THEN 'Unscorable' END AS habitat
  FROM b
), k AS (
  SELECT * FROM c WHERE habitat IS DISTINCT FROM 'Unscorable'
), s AS (
  SELECT campaignid, sample, sum(count) AS total_points_annotated,
         sum(count) FILTER (WHERE habitat = 'Macroalgae') AS ma,
         sum(count) FILTER (WHERE habitat = 'Seagrasses') AS sg,
         sum(count) FILTER (WHERE habitat = 'Sessile invertebrates') AS si,
         sum(count) FILTER (WHERE habitat = 'Consolidated (hard)') AS ch,
         sum(count) FILTER (WHERE habitat = 'Unconsolidated (soft)') AS us
  FROM k GROUP BY campaignid, sample
), l AS (
  SELECT campaignid, sample, total_points_annotated, h.habitat,
         CASE h.habitat WHEN 'Macroalgae' THEN coalesce(ma, 0) WHEN 'Seagrasses' THEN coalesce(sg, 0)
              WHEN 'Sessile invertebrates' THEN coalesce(si, 0) WHEN 'Consolidated (hard)' THEN coalesce(ch, 0)
              WHEN 'Unconsolidated (soft)' THEN coalesce(us, 0)
              ELSE coalesce(ma, 0) + coalesce(sg, 0) + coalesce(si, 0) + coalesce(ch, 0) END AS count
  FROM s, (VALUES ('Macroalgae'), ('Seagrasses'), ('Sessile invertebrates'), ('Consolidated (hard)'),
                  ('Unconsolidated (soft)'), ('reef')) h(habitat)
)
SELECT campaignid, sample, habitat, CAST(count AS BIGINT) AS count,
       CAST(total_points_annotated AS BIGINT) AS total_points_annotated,
       count / total_points_annotated AS share
FROM l
), rs AS (
WITH r AS (
WITH r AS (
WITH coded AS (
  SELECT p.point_id, p.campaignid, p.sample, p.view, p.relief_annotated, p.label_lineage_names,
         CASE WHEN p.label_lineage_names IN ('Unscorable', '3 Field of View > Open') THEN '00000001'
              ELSE ls.caab_code END AS caab_code
  FROM seabed_points p LEFT JOIN label_scheme ls ON ls.uuid = p.label_uuid
)
SELECT c.*, b.level_1, b.level_2, b.level_3, b.level_4, b.level_5, b.level_6, b.level_7, b.level_8,
       b.family, b.genus, b.species
FROM coded c LEFT JOIN benthic_classes b ON b.caab_code = c.caab_code
)
SELECT campaignid, sample, caab_code, level_1, level_2, level_3, level_4, level_5, level_6, level_7, level_8, count(*) AS count
FROM r WHERE relief_annotated IN ('yes', 'Yes')
GROUP BY campaignid, sample, caab_code, level_1, level_2, level_3, level_4, level_5, level_6, level_7, level_8
), v AS (
  SELECT campaignid, sample, count AS w, TRY_CAST(level_5 AS DOUBLE) AS x FROM r WHERE level_5 IS NOT NULL
), a AS (
  SELECT campaignid, sample, sum(w) AS n_points, sum(w) FILTER (WHERE x IS NOT NULL) AS n_num,
         sum(w) FILTER (WHERE x IS NULL) AS n_bad, sum(w * x) AS swx, sum(w * x * x) AS swxx
  FROM v GROUP BY campaignid, sample
)
SELECT campaignid, sample,
       CASE WHEN coalesce(n_bad, 0) = 0 THEN swx / n_num END AS mean_relief,
       CASE WHEN n_num >= 2 THEN sqrt(greatest(0, (swxx - swx * swx / n_num) / (n_num - 1))) END AS sd_relief,
       CAST(n_points AS BIGINT) AS n_points
FROM a
)
SELECT sr.campaignid, sr.sample, sr.n_taxa, sr.total_abundance, hc.share AS reef_share, rs.mean_relief
FROM sr
LEFT JOIN hc ON hc.campaignid = sr.campaignid AND hc.sample = sr.sample AND hc.habitat = 'reef'
LEFT JOIN rs ON rs.campaignid = sr.campaignid AND rs.sample = sr.sample
