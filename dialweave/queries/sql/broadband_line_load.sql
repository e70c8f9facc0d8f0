-- uses: broadband
SELECT line_id, string_split(file_path, '/')[-2] AS folder, len(field)::INT AS field_count,
    len(field) >= 5 AS accepted, kept[1] AS login,
    CASE WHEN regexp_full_match(kept[2], '[0-9]{14}') AND kept[2] >= '0001'
        THEN try_strptime(kept[2], '%Y%m%d%H%M%S')
    END AS visit_ts,
    kept[3] AS client_address, kept[4] AS referrer_b64, kept[5] AS url
FROM (SELECT *, CASE WHEN len(field) >= 5 THEN field END AS kept FROM broadband)
