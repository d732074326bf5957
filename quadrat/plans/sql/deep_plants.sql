-- Plants recorded deeper than 70 m.
WITH hs AS (
WITH hc AS (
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
SELECT s.campaignid, s.sample, s.latitude_dd, s.longitude_dd, s.depth_m, hc.habitat, hc.count,
       hc.total_points_annotated, hc.share, rs.mean_relief, rs.sd_relief
FROM survey_samples s
LEFT JOIN hc ON hc.campaignid = s.campaignid AND hc.sample = s.sample
LEFT JOIN rs ON rs.campaignid = s.campaignid AND rs.sample = s.sample
)
SELECT campaignid, sample, depth_m, habitat, count FROM hs
WHERE habitat IN ('Macroalgae', 'Seagrasses') AND count > 0 AND depth_m > 70
