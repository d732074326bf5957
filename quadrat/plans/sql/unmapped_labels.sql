-- Label lineages with no class code or no broad group.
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
), l AS (
  SELECT CASE WHEN relief_annotated IN ('yes', 'Yes') THEN 'relief' ELSE 'benthos' END AS layer, *
  FROM r WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No', 'yes', 'Yes')
), f AS (
  SELECT layer, 'no code' AS reason, label_lineage_names FROM l WHERE caab_code IS NULL
  UNION ALL
  SELECT layer, 'no level_2', label_lineage_names FROM l WHERE layer = 'benthos' AND level_2 IS NULL
)
SELECT layer, reason, label_lineage_names, count(*) AS n_points FROM f GROUP BY layer, reason, label_lineage_names
