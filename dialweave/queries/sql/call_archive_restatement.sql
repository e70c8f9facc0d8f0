SELECT record_id, coalesce(year(start_ts) * 100 + month(start_ts), folder_month)::INT AS call_month, folder_month,
    caller, callee, start_ts, duration_s
FROM call_records
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY folder_month DESC, start_ts DESC NULLS LAST, duration_s DESC NULLS LAST, caller DESC NULLS LAST,
        callee DESC NULLS LAST
) = 1
