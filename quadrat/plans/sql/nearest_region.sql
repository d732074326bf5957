-- Region of each deployment position: the containing polygon (planar even-odd rule, edges inside),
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
