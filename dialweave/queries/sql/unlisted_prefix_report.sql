SELECT left(number, 3) AS prefix, count(*) AS call_ends, count(DISTINCT number) AS numbers
FROM (SELECT right(unnest([caller, callee]), 11) AS number FROM call_records)
WHERE regexp_full_match(number, '1(4[0-9]|54|6[0-9]|7[1-59]|9[0-9])[0-9]{8}')
GROUP BY ALL
