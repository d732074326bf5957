-- Annotations and measurements whose period label is missing.
SELECT 'points' AS source, campaignid, sample, family, genus, species, number, frame
FROM frame_points WHERE period IS NULL OR period IN ('NA', '')
UNION ALL
SELECT 'lengths', campaignid, coalesce(opcode, sample), family, genus, species,
       CAST(number AS VARCHAR), frame_left
FROM stereo_lengths WHERE period IS NULL OR period IN ('NA', '')
