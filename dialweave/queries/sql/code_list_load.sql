-- uses: codes
SELECT kind, code, arg_max(city, line_id) AS city, count(*) AS listings FROM codes GROUP BY kind, code
