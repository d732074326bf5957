-- Listed taxa seen in a marine region where the life-history list never recorded them.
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
), cl AS (
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS sample, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, range_mm, rms_mm, precision_mm
  FROM stereo_lengths
), ok AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples
  WHERE successful_length = 'Yes' AND sample IS NOT NULL
), kept AS (
  SELECT l.campaignid, l.sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, range_mm, rms_mm, precision_mm
  FROM l JOIN ok ON ok.campaignid = l.campaignid AND ok.sample = l.sample
), k2 AS (
  SELECT * FROM kept WHERE family <> 'Unknown'
), copies AS (
  SELECT campaignid, sample, family, genus, species, CAST(1 AS BIGINT) AS number,
         length_mm, range_mm, rms_mm, precision_mm
  FROM k2, range(CASE WHEN k2.number > 0 THEN k2.number ELSE 0 END) r
), taxa AS (
  SELECT DISTINCT campaignid, family, genus, species FROM k2
)
SELECT * FROM copies
UNION ALL
SELECT ok.campaignid, ok.sample, t.family, t.genus, t.species, CAST(0 AS BIGINT),
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM ok JOIN taxa t ON t.campaignid = ok.campaignid
WHERE NOT EXISTS (SELECT 1 FROM copies c WHERE c.campaignid = ok.campaignid AND c.sample = ok.sample
                  AND c.family = t.family AND c.genus = t.genus AND c.species = t.species)
), nr AS (
-- else the region of the nearest edge by great-circle distance to the arc between its ends.
WITH pts AS (
  SELECT DISTINCT campaignid, sample, latitude_dd, longitude_dd FROM survey_samples
  WHERE latitude_dd IS NOT NULL AND longitude_dd IS NOT NULL
), e AS (
  SELECT DISTINCT ON (polygon_id, edge_index) region, polygon_id, x1, y1, x2, y2 FROM region_edges
), pp AS (
  SELECT p.campaignid, p.sample, p.latitude_dd, p.longitude_dd, e.polygon_id, e.region,
         sum(CASE WHEN (e.y1 > p.latitude_dd) <> (e.y2 > p.latitude_dd)
                   AND p.longitude_dd < (e.x2 - e.x1) * (p.latitude_dd - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS n_cross,
         max(CASE WHEN abs((e.x2 - e.x1) * (p.latitude_dd - e.y1) - (e.y2 - e.y1) * (p.longitude_dd - e.x1)) <= 1e-12
                   AND p.longitude_dd BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude_dd BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                  THEN 1 ELSE 0 END) AS on_edge
  FROM pts p, e
  GROUP BY p.campaignid, p.sample, p.latitude_dd, p.longitude_dd, e.polygon_id, e.region
), inside AS (
  SELECT campaignid, sample, latitude_dd, longitude_dd, min(region) AS marine_region
  FROM pp WHERE n_cross % 2 = 1 OR on_edge = 1
  GROUP BY campaignid, sample, latitude_dd, longitude_dd
), outside AS (
  SELECT * FROM pts p WHERE NOT EXISTS (
    SELECT 1 FROM inside i WHERE i.campaignid IS NOT DISTINCT FROM p.campaignid
      AND i.sample IS NOT DISTINCT FROM p.sample AND i.latitude_dd = p.latitude_dd
      AND i.longitude_dd = p.longitude_dd)
), v AS (
  SELECT o.campaignid, o.sample, o.latitude_dd, o.longitude_dd, e.region,
         cos(radians(o.latitude_dd)) * cos(radians(o.longitude_dd)) AS px,
         cos(radians(o.latitude_dd)) * sin(radians(o.longitude_dd)) AS py,
         sin(radians(o.latitude_dd)) AS pz,
         cos(radians(e.y1)) * cos(radians(e.x1)) AS ax, cos(radians(e.y1)) * sin(radians(e.x1)) AS ay,
         sin(radians(e.y1)) AS az,
         cos(radians(e.y2)) * cos(radians(e.x2)) AS bx, cos(radians(e.y2)) * sin(radians(e.x2)) AS by_,
         sin(radians(e.y2)) AS bz
  FROM outside o, e
), n AS (
  SELECT *, ay * bz - az * by_ AS nx, az * bx - ax * bz AS ny, ax * by_ - ay * bx AS nz FROM v
), f AS (
  SELECT *, sqrt(nx * nx + ny * ny + nz * nz) AS nl, px * nx + py * ny + pz * nz AS pn,
         atan2(sqrt((py * az - pz * ay) ^ 2 + (pz * ax - px * az) ^ 2 + (px * ay - py * ax) ^ 2),
               px * ax + py * ay + pz * az) AS da,
         atan2(sqrt((py * bz - pz * by_) ^ 2 + (pz * bx - px * bz) ^ 2 + (px * by_ - py * bx) ^ 2),
               px * bx + py * by_ + pz * bz) AS db
  FROM n
), g AS (
  SELECT *, px * nl * nl - nx * pn AS cx, py * nl * nl - ny * pn AS cy, pz * nl * nl - nz * pn AS cz FROM f
), h AS (
  SELECT campaignid, sample, latitude_dd, longitude_dd, region,
         CASE WHEN nl > 0 AND sqrt(cx * cx + cy * cy + cz * cz) > 0
                   AND ((ay * cz - az * cy) * nx + (az * cx - ax * cz) * ny + (ax * cy - ay * cx) * nz) >= 0
                   AND ((cy * bz - cz * by_) * nx + (cz * bx - cx * bz) * ny + (cx * by_ - cy * bx) * nz) >= 0
              THEN least(asin(least(1.0, abs(pn) / nl)), da, db)
              ELSE least(da, db) END * 6371008.8 AS d
  FROM g
), best AS (
  SELECT campaignid, sample, latitude_dd, longitude_dd,
         arg_min(region, (d, region)) AS marine_region, min(d) AS distance_m
  FROM h GROUP BY campaignid, sample, latitude_dd, longitude_dd
)
SELECT campaignid, sample, latitude_dd, longitude_dd, marine_region, true AS inside, 0.0 AS distance_m FROM inside
UNION ALL
SELECT campaignid, sample, latitude_dd, longitude_dd, marine_region, false, distance_m FROM best
), tr AS (
SELECT DISTINCT family, genus, species, caab_code, r AS marine_region
FROM (SELECT family, genus, species, caab_code, unnest(marine_region) AS r FROM taxa_traits)
WHERE r IS NOT NULL
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
), obs AS (
  SELECT 'count' AS source, campaignid, sample, family, genus, species FROM cc WHERE count > 0
  UNION ALL
  SELECT 'length', campaignid, sample, family, genus, species FROM cl WHERE number > 0
), r AS (
  SELECT o.source, o.campaignid, o.sample,
         coalesce(s.family_correct, o.family) AS family, coalesce(s.genus_correct, o.genus) AS genus,
         coalesce(s.species_correct, o.species) AS species
  FROM obs o LEFT JOIN syn s ON s.family = o.family AND s.genus = o.genus AND s.species = o.species
)
SELECT DISTINCT r.source, r.campaignid, r.sample, r.family, r.genus, r.species, nr.marine_region
FROM r JOIN nr ON nr.campaignid = r.campaignid AND nr.sample = r.sample
WHERE EXISTS (SELECT 1 FROM taxa_traits t WHERE t.family = r.family AND t.genus = r.genus AND t.species = r.species)
  AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.family = r.family AND tr.genus = r.genus AND tr.species = r.species
                  AND tr.marine_region = nr.marine_region)
