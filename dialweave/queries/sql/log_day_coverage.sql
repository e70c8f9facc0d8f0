WITH dated AS (
    SELECT agent, file_name, try_cast(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS log_day
    FROM gateway_log
    WHERE log_day >= DATE '0001-01-01'
),
calendar AS (
    SELECT agent, min(log_day) AS first_day,
        unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS log_day
    FROM dated
    GROUP BY agent
)
SELECT agent, strftime(log_day, '%Y%m%d') AS day_code, printf('%03d', log_day - first_day + 1) AS day_no,
    count(DISTINCT file_name) AS files, count(file_name) AS log_lines
FROM calendar LEFT JOIN dated USING (agent, log_day)
GROUP BY ALL
