SELECT folder_month, date_diff('month', start_ts, make_date(folder_month // 100, folder_month % 100, 1)) AS months_late,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY folder_month) AS month_share
FROM call_records
GROUP BY folder_month, months_late
