-- uses: percent_decoded
-- Visits whose decoded URL carries a hardware address from the watch list.
SELECT visit_id, visit_ts, subscriber,
    nullif(regexp_extract(plain, '(?s)^.+(([0-9A-Fa-f]{2}[:,-]){5}[0-9A-Fa-f]{2})', 1), '') AS mac
FROM mobile_visits JOIN percent_decoded ON url = encoded
WHERE subscriber IS NOT NULL AND mac IN (SELECT line FROM request_lines WHERE list_name = 'macs')
