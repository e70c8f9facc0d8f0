-- uses: customer_matches
SELECT *, guid || '10' || label_no AS label,
    count(DISTINCT guid) OVER () AS all_subjects, count(*) OVER () AS all_numbers
FROM (
    SELECT guid, number, min(source) AS first_source,
        (row_number() OVER (PARTITION BY guid ORDER BY min(source), number))::INT AS label_no
    FROM customer_matches
    GROUP BY guid, number
    QUALIFY label_no <= 5
)
