-- uses: customers codes
WITH checked AS (
    SELECT line_id, identity,
        CASE WHEN regexp_matches(identity, '^[0-9]{17}') THEN
            '10X98765432'[1 + (list_sum(list_transform(
                [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2],
                lambda weight, place: weight * try_cast(identity[place] AS INT)
            )) % 11)::INT]
        END AS expected_check
    FROM customers
)
SELECT line_id, expected_check,
    CASE
        WHEN expected_check IS NULL OR length(identity) <> 18 THEN 'bad_form'
        WHEN upper(identity[18]) <> expected_check THEN 'bad_check'
        WHEN try_strptime(identity[7:14], '%Y%m%d') IS NULL OR identity[7:10] = '0000' THEN 'bad_date'
        WHEN identity[1:6] NOT IN (SELECT code FROM codes WHERE kind = 'area') THEN 'unknown_area'
        ELSE 'valid'
    END AS status
FROM checked
