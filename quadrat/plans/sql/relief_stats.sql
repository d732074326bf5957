-- Point-weighted mean and sample deviation of the relief score per deployment.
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
