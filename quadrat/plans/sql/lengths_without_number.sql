-- Stereo rows without a usable count.
SELECT campaignid, opcode, sample, kind, family, genus, species, number, length_mm
FROM stereo_lengths WHERE number IS NULL OR number = 0
