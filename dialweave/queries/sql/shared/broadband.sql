-- Broadband lines with their fields, trailing empty ones dropped.
SELECT *, CASE WHEN rtrim(line, '|') = '' THEN [] ELSE string_split(rtrim(line, '|'), '|') END AS field
FROM broadband_lines
