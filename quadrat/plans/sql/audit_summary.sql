-- Number of findings of every quality check.
SELECT 'duplicate_samples' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, sample, count(*) AS n
FROM survey_samples GROUP BY campaignid, sample HAVING count(*) > 1
)
UNION ALL
SELECT 'duplicate_coordinates' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, sample, latitude_dd, longitude_dd, n_at_position
FROM (SELECT *, count(*) OVER (PARTITION BY latitude_dd, longitude_dd) AS n_at_position
      FROM survey_samples WHERE latitude_dd IS NOT NULL AND longitude_dd IS NOT NULL)
WHERE n_at_position > 1
)
UNION ALL
SELECT 'samples_without_counts' AS check_name, count(*) AS n_rows FROM (
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM frame_points p WHERE p.campaignid = s.campaignid AND p.sample = s.sample)
)
UNION ALL
SELECT 'samples_without_lengths' AS check_name, count(*) AS n_rows FROM (
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stereo_lengths l
                  WHERE l.campaignid = s.campaignid AND coalesce(l.opcode, l.sample) = s.sample)
)
UNION ALL
SELECT 'orphan_observations' AS check_name, count(*) AS n_rows FROM (
WITH obs AS (
  SELECT 'points' AS source, campaignid, sample FROM frame_points
  UNION ALL
  SELECT 'lengths', campaignid, coalesce(opcode, sample) FROM stereo_lengths
  UNION ALL
  SELECT 'periods', campaignid, sample FROM video_periods
)
SELECT source, campaignid, sample, count(*) AS n_rows
FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = o.campaignid AND s.sample = o.sample)
GROUP BY source, campaignid, sample
)
UNION ALL
SELECT 'periods_without_end' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, sample, period_index, period, time_start, time_end
FROM video_periods WHERE has_end = 0
)
UNION ALL
SELECT 'samples_without_period' AS check_name, count(*) AS n_rows FROM (
SELECT DISTINCT s.campaignid, s.sample, s.successful_count, s.successful_length
FROM survey_samples s
WHERE s.sample IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM video_periods v WHERE v.campaignid = s.campaignid AND v.sample = s.sample)
)
UNION ALL
SELECT 'observations_outside_period' AS check_name, count(*) AS n_rows FROM (
SELECT 'points' AS source, campaignid, sample, family, genus, species, number, frame
FROM frame_points WHERE period IS NULL OR period IN ('NA', '')
UNION ALL
SELECT 'lengths', campaignid, coalesce(opcode, sample), family, genus, species,
       CAST(number AS VARCHAR), frame_left
FROM stereo_lengths WHERE period IS NULL OR period IN ('NA', '')
)
UNION ALL
SELECT 'wrong_period_length' AS check_name, count(*) AS n_rows FROM (
WITH d AS (
  SELECT DISTINCT campaignid, sample, period, time_start, time_end, has_end FROM video_periods
), m AS (
  SELECT *, round_even(time_end - time_start, 0) AS period_minutes,
         CASE WHEN campaignid LIKE '%stereo-BRUVs%' THEN 60
              WHEN campaignid LIKE '%BOSS%' THEN 3 END AS expected
  FROM d
)
SELECT campaignid, sample, period, time_start, time_end, has_end, period_minutes
FROM m WHERE period_minutes IS NULL OR period_minutes IS DISTINCT FROM expected
)
UNION ALL
SELECT 'points_without_number' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, sample, filename, period, periodtime, frame, family, genus, species, number, stage, comment
FROM frame_points WHERE number IS NULL OR number IN ('NA', '0', '', ' ')
)
UNION ALL
SELECT 'lengths_without_number' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, opcode, sample, kind, family, genus, species, number, length_mm
FROM stereo_lengths WHERE number IS NULL OR number = 0
)
UNION ALL
SELECT 'length_vs_maxn' AS check_name, count(*) AS n_rows FROM (
WITH cl AS (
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
), cc AS (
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
), l AS (
  SELECT campaignid, sample, family, genus, species, sum(number) AS length_maxn FROM cl GROUP BY ALL
), m AS (
  SELECT campaignid, sample, family, genus, species, sum(count) AS count FROM cc GROUP BY ALL
)
SELECT coalesce(l.campaignid, m.campaignid) AS campaignid, coalesce(l.sample, m.sample) AS sample,
       coalesce(l.family, m.family) AS family, coalesce(l.genus, m.genus) AS genus,
       coalesce(l.species, m.species) AS species,
       CAST(coalesce(l.length_maxn, 0) AS BIGINT) AS length_maxn, m.count
FROM l FULL JOIN m
  ON l.campaignid IS NOT DISTINCT FROM m.campaignid AND l.sample IS NOT DISTINCT FROM m.sample
 AND l.family IS NOT DISTINCT FROM m.family AND l.genus IS NOT DISTINCT FROM m.genus
 AND l.species IS NOT DISTINCT FROM m.species
WHERE m.count IS NULL OR coalesce(l.length_maxn, 0) <> m.count
)
UNION ALL
SELECT 'count_length_reconciliation' AS check_name, count(*) AS n_rows FROM (
WITH cu AS (
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, max(total) AS count
  FROM ft GROUP BY campaignid, sample, family, genus, species
), gated AS (
  SELECT m.* FROM m
  WHERE count > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                              WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                                AND s.successful_count = 'Yes')
), cleaned AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         count
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, sample, family, genus, species, count, 'AD' AS stage,
       concat_ws(' ', family, genus, species) AS scientific, caab_code
FROM coded
), lu AS (
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS opcode, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM stereo_lengths
), gated AS (
  SELECT l.* FROM l
  WHERE EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = l.campaignid
                AND s.sample = l.opcode AND s.successful_length = 'Yes')
), cleaned AS (
  SELECT campaignid, opcode,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, opcode, caab_code, number AS count, family, genus, species,
       CASE WHEN isnan(length_mm) THEN NULL ELSE length_mm END AS length_mm,
       CASE WHEN isnan(precision_mm) THEN NULL ELSE precision_mm END AS precision_mm,
       CASE WHEN isnan(range_mm) THEN NULL ELSE range_mm END AS range_mm,
       CASE WHEN isnan(rms_mm) THEN NULL ELSE rms_mm END AS rms_mm,
       'AD' AS stage
FROM coded
), c AS (
  SELECT campaignid, sample, family, genus, species, stage, sum(count) AS maxn_total FROM cu GROUP BY ALL
), l AS (
  SELECT campaignid, opcode AS sample, family, genus, species, stage,
         CASE WHEN count(count) = count(*) THEN sum(count) END AS n_lengths,
         sum(count) AS length_count_total
  FROM lu GROUP BY campaignid, opcode, family, genus, species, stage
), j AS (
  SELECT coalesce(c.campaignid, l.campaignid) AS campaignid, coalesce(c.sample, l.sample) AS sample,
         coalesce(c.family, l.family) AS family, coalesce(c.genus, l.genus) AS genus,
         coalesce(c.species, l.species) AS species, coalesce(c.stage, l.stage) AS stage,
         coalesce(c.maxn_total, 0) AS maxn_total,
         CAST(coalesce(l.n_lengths, 0) AS BIGINT) AS n_lengths,
         CAST(coalesce(l.length_count_total, 0) AS BIGINT) AS length_count_total
  FROM c FULL JOIN l
    ON c.campaignid IS NOT DISTINCT FROM l.campaignid AND c.sample IS NOT DISTINCT FROM l.sample
   AND c.family IS NOT DISTINCT FROM l.family AND c.genus IS NOT DISTINCT FROM l.genus
   AND c.species IS NOT DISTINCT FROM l.species AND c.stage IS NOT DISTINCT FROM l.stage
)
SELECT campaignid, sample, family, genus, species, stage, maxn_total, n_lengths, length_count_total,
       n_lengths - maxn_total AS excess_lengths, length_count_total - maxn_total AS excess_count
FROM j
WHERE (n_lengths - maxn_total <> 0 OR length_count_total - maxn_total <> 0)
  AND EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = j.campaignid AND s.sample = j.sample
              AND s.successful_length = 'Yes')
)
UNION ALL
SELECT 'lengths_without_count' AS check_name, count(*) AS n_rows FROM (
WITH cu AS (
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, max(total) AS count
  FROM ft GROUP BY campaignid, sample, family, genus, species
), gated AS (
  SELECT m.* FROM m
  WHERE count > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                              WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                                AND s.successful_count = 'Yes')
), cleaned AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         count
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, sample, family, genus, species, count, 'AD' AS stage,
       concat_ws(' ', family, genus, species) AS scientific, caab_code
FROM coded
), lu AS (
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS opcode, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM stereo_lengths
), gated AS (
  SELECT l.* FROM l
  WHERE EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = l.campaignid
                AND s.sample = l.opcode AND s.successful_length = 'Yes')
), cleaned AS (
  SELECT campaignid, opcode,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, opcode, caab_code, number AS count, family, genus, species,
       CASE WHEN isnan(length_mm) THEN NULL ELSE length_mm END AS length_mm,
       CASE WHEN isnan(precision_mm) THEN NULL ELSE precision_mm END AS precision_mm,
       CASE WHEN isnan(range_mm) THEN NULL ELSE range_mm END AS range_mm,
       CASE WHEN isnan(rms_mm) THEN NULL ELSE rms_mm END AS rms_mm,
       'AD' AS stage
FROM coded
)
SELECT DISTINCT campaignid, opcode AS sample, family, genus, species FROM lu
WHERE NOT EXISTS (SELECT 1 FROM cu WHERE cu.campaignid IS NOT DISTINCT FROM lu.campaignid
                  AND cu.sample IS NOT DISTINCT FROM lu.opcode AND cu.family IS NOT DISTINCT FROM lu.family
                  AND cu.genus IS NOT DISTINCT FROM lu.genus AND cu.species IS NOT DISTINCT FROM lu.species)
)
UNION ALL
SELECT 'synonyms_used' AS check_name, count(*) AS n_rows FROM (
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
), taxa AS (
  SELECT DISTINCT 'count' AS source, family, genus, species FROM cc
  UNION
  SELECT DISTINCT 'length', family, genus, species FROM cl
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
)
SELECT DISTINCT t.source, concat_ws(' ', t.family, t.genus, t.species) AS old_name,
       concat_ws(' ', coalesce(s.family_correct, 'NA'), coalesce(s.genus_correct, 'NA'),
                 coalesce(s.species_correct, 'NA')) AS new_name
FROM taxa t JOIN syn s ON s.family = t.family AND s.genus = t.genus AND s.species = t.species
WHERE s.genus_correct IS NOT NULL
)
UNION ALL
SELECT 'out_of_region_taxa' AS check_name, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'taxa_not_in_list' AS check_name, count(*) AS n_rows FROM (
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
SELECT DISTINCT source, campaignid, sample, family, genus, species FROM r
WHERE NOT EXISTS (SELECT 1 FROM taxa_traits t WHERE t.family = r.family AND t.genus = r.genus AND t.species = r.species)
)
UNION ALL
SELECT 'length_outliers' AS check_name, count(*) AS n_rows FROM (
WITH cl AS (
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
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct FROM taxon_synonyms
), b AS (
SELECT family, genus, species, caab_code, length_max_mm,
       0.15 * length_max_mm AS min_length_mm, 0.85 * length_max_mm AS max_length_mm
FROM taxa_traits WHERE length_max_mm IS NOT NULL
), r AS (
  SELECT o.campaignid, o.sample, coalesce(s.family_correct, o.family) AS family,
         coalesce(s.genus_correct, o.genus) AS genus, coalesce(s.species_correct, o.species) AS species,
         o.length_mm
  FROM cl o LEFT JOIN syn s ON s.family = o.family AND s.genus = o.genus AND s.species = o.species
)
SELECT r.campaignid, r.sample, r.family, r.genus, r.species, r.length_mm, b.min_length_mm,
       b.max_length_mm, b.length_max_mm,
       CASE WHEN r.length_mm < b.min_length_mm THEN 'too small' ELSE 'too big' END AS reason,
       CASE WHEN r.length_mm < b.min_length_mm THEN b.min_length_mm - r.length_mm
            ELSE r.length_mm - b.max_length_mm END AS difference,
       r.length_mm / b.length_max_mm * 100 AS percent_of_fb_max
FROM r JOIN b ON b.family = r.family AND b.genus = r.genus AND b.species = r.species
WHERE r.length_mm < b.min_length_mm OR r.length_mm > b.max_length_mm
)
UNION ALL
SELECT 'over_rms' AS check_name, count(*) AS n_rows FROM (
WITH cl AS (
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
)
SELECT campaignid, sample, family, genus, species, length_mm, rms_mm FROM cl
WHERE rms_mm > 20 AND NOT isnan(rms_mm)
)
UNION ALL
SELECT 'over_precision' AS check_name, count(*) AS n_rows FROM (
WITH cl AS (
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
)
SELECT campaignid, sample, family, genus, species, length_mm, precision_mm,
       CASE WHEN length_mm <> 0 THEN precision_mm / length_mm * 100 END AS precision_percent
FROM cl
WHERE NOT isnan(precision_mm) AND NOT isnan(length_mm)
  AND ((length_mm <> 0 AND precision_mm / length_mm * 100 > 10) OR (length_mm = 0 AND precision_mm > 0))
)
UNION ALL
SELECT 'over_range' AS check_name, count(*) AS n_rows FROM (
WITH cl AS (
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
)
SELECT campaignid, sample, family, genus, species, length_mm, range_mm FROM cl
WHERE range_mm > 8000 AND NOT isnan(range_mm)
)
UNION ALL
SELECT 'missing_codes' AS check_name, count(*) AS n_rows FROM (
WITH cu AS (
WITH p AS (
  SELECT campaignid, sample, filename, periodtime, frame, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         stage,
         CASE WHEN regexp_full_match(number, '\s*[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(trim(number) AS DOUBLE) END AS n
  FROM frame_points
), ft AS (
  SELECT campaignid, sample, family, genus, species,
         CASE WHEN count(n) = count(*) THEN sum(n) END AS total
  FROM p
  GROUP BY campaignid, sample, filename, periodtime, frame, family, genus, species, stage
), m AS (
  SELECT campaignid, sample, family, genus, species, max(total) AS count
  FROM ft GROUP BY campaignid, sample, family, genus, species
), gated AS (
  SELECT m.* FROM m
  WHERE count > 0 AND EXISTS (SELECT 1 FROM survey_samples s
                              WHERE s.campaignid = m.campaignid AND s.sample = m.sample
                                AND s.successful_count = 'Yes')
), cleaned AS (
  SELECT campaignid, sample,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         count
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, sample, family, genus, species, count, 'AD' AS stage,
       concat_ws(' ', family, genus, species) AS scientific, caab_code
FROM coded
), lu AS (
WITH l AS (
  SELECT campaignid, coalesce(opcode, sample) AS opcode, family, genus,
         CASE WHEN species IN ('sp', 'sp1', 'sp2', 'sp10') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM stereo_lengths
), gated AS (
  SELECT l.* FROM l
  WHERE EXISTS (SELECT 1 FROM survey_samples s WHERE s.campaignid = l.campaignid
                AND s.sample = l.opcode AND s.successful_length = 'Yes')
), cleaned AS (
  SELECT campaignid, opcode,
         CASE WHEN family IS NULL OR family IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE family END AS family,
         CASE WHEN genus IS NULL OR genus IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'Unknown' ELSE genus END AS genus,
         CASE WHEN species IS NULL OR species IN ('NA', 'NANA', 'unknown', '', ' ') THEN 'spp' ELSE species END AS species,
         number, length_mm, precision_mm, range_mm, rms_mm
  FROM gated
), known AS (
  SELECT * FROM cleaned WHERE family <> 'Unknown'
), ov AS (
  SELECT * REPLACE (
           CASE WHEN genus IN ('Anoplocapros', 'Aracana') THEN 'Aracanidae' ELSE family END AS family,
           CASE WHEN genus = 'Dasyatis' THEN 'Bathytoshia' ELSE genus END AS genus)
  FROM known
), syn AS (
  SELECT DISTINCT family, genus, species, family_correct, genus_correct, species_correct
  FROM taxon_synonyms
), renamed AS (
  SELECT ov.* REPLACE (coalesce(syn.family_correct, ov.family) AS family,
                       coalesce(syn.genus_correct, ov.genus) AS genus,
                       coalesce(syn.species_correct, ov.species) AS species)
  FROM ov LEFT JOIN syn ON syn.family = ov.family AND syn.genus = ov.genus AND syn.species = ov.species
), coded AS (
  SELECT renamed.*, tr.caab_code
  FROM renamed LEFT JOIN taxa_traits tr
    ON tr.family = renamed.family AND tr.genus = renamed.genus AND tr.species = renamed.species
)
SELECT campaignid, opcode, caab_code, number AS count, family, genus, species,
       CASE WHEN isnan(length_mm) THEN NULL ELSE length_mm END AS length_mm,
       CASE WHEN isnan(precision_mm) THEN NULL ELSE precision_mm END AS precision_mm,
       CASE WHEN isnan(range_mm) THEN NULL ELSE range_mm END AS range_mm,
       CASE WHEN isnan(rms_mm) THEN NULL ELSE rms_mm END AS rms_mm,
       'AD' AS stage
FROM coded
), u AS (
  SELECT 'count' AS source, campaignid, sample, family, genus, species, caab_code FROM cu
  UNION ALL
  SELECT 'length', campaignid, opcode, family, genus, species, caab_code FROM lu
), srcs AS (
  SELECT 'count' AS source UNION ALL SELECT 'length'
)
SELECT srcs.source, count(u.source) AS n_rows,
       coalesce(string_agg(DISTINCT u.species, ', ' ORDER BY u.species), '') AS species_list,
       count(DISTINCT (u.campaignid, u.sample, u.family, u.genus, u.species)) AS n_sample_taxa
FROM srcs LEFT JOIN u ON u.source = srcs.source AND u.caab_code IS NULL
GROUP BY srcs.source
)
UNION ALL
SELECT 'unmapped_labels' AS check_name, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'wrong_point_count' AS check_name, count(*) AS n_rows FROM (
WITH pts AS (
  SELECT CASE WHEN relief_annotated IN ('yes', 'Yes') THEN 'relief' ELSE 'habitat' END AS layer,
         campaignid, sample
  FROM seabed_points WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No', 'yes', 'Yes')
), n AS (
  SELECT layer, campaignid, sample, count(*) AS points_annotated FROM pts GROUP BY layer, campaignid, sample
), flags AS (
  SELECT DISTINCT campaignid, sample, successful_habitat_forward, successful_habitat_backward,
         CASE WHEN successful_habitat_forward = 'Yes' AND successful_habitat_backward = 'Yes' THEN 40
              WHEN (successful_habitat_forward = 'Yes' AND successful_habitat_backward = 'No')
                OR (successful_habitat_forward = 'No' AND successful_habitat_backward = 'Yes') THEN 20
              WHEN successful_habitat_forward = 'No' AND successful_habitat_backward = 'No' THEN 0 END AS expected
  FROM survey_samples
)
SELECT n.layer, n.campaignid, n.sample, f.successful_habitat_forward, f.successful_habitat_backward,
       n.points_annotated, CAST(f.expected AS BIGINT) AS expected
FROM n JOIN flags f ON f.campaignid = n.campaignid AND f.sample = n.sample
WHERE f.expected IS NOT NULL AND f.expected <> n.points_annotated
)
UNION ALL
SELECT 'habitat_metadata_coverage' AS check_name, count(*) AS n_rows FROM (
WITH pts AS (
  SELECT DISTINCT CASE WHEN relief_annotated IN ('yes', 'Yes') THEN 'relief' ELSE 'habitat' END AS layer,
         campaignid, sample
  FROM seabed_points WHERE relief_annotated IS NULL OR relief_annotated IN ('no', 'No', 'yes', 'Yes')
), sheet AS (
  SELECT DISTINCT campaignid, sample FROM survey_samples WHERE sample IS NOT NULL
), layers AS (
  SELECT 'habitat' AS layer UNION ALL SELECT 'relief'
)
SELECT p.layer, 'no_metadata' AS side, p.campaignid, p.sample FROM pts p
WHERE NOT EXISTS (SELECT 1 FROM sheet s WHERE s.campaignid = p.campaignid AND s.sample = p.sample)
UNION ALL
SELECT l.layer, 'no_points', s.campaignid, s.sample FROM sheet s, layers l
WHERE NOT EXISTS (SELECT 1 FROM pts p WHERE p.layer = l.layer AND p.campaignid = s.campaignid AND p.sample = s.sample)
)
UNION ALL
SELECT 'deep_plants' AS check_name, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'malformed_sample_ids' AS check_name, count(*) AS n_rows FROM (
SELECT campaignid, sample,
       CASE WHEN sample IS NULL THEN 'null' WHEN sample = '' THEN 'empty' ELSE 'padded' END AS reason
FROM survey_samples
WHERE sample IS NULL OR sample = '' OR regexp_matches(sample, '^\s|\s$')
)
UNION ALL
SELECT 'lookup_key_conflicts' AS check_name, count(*) AS n_rows FROM (
WITH k AS (
  SELECT 'taxa_traits' AS lookup, concat_ws(' ', family, genus, species) AS key_value FROM taxa_traits
  UNION ALL
  SELECT 'taxon_synonyms', concat_ws(' ', family, genus, species) FROM taxon_synonyms
  UNION ALL
  SELECT 'label_scheme', caab_code FROM label_scheme WHERE caab_code IS NOT NULL
)
SELECT lookup, key_value, count(*) AS n_rows FROM k GROUP BY lookup, key_value HAVING count(*) > 1
)
