-- uses: call_sides personal_contacts
WITH ages AS (
    SELECT number, NOT bool_or(recent) AS is_old, bool_and(recent) AS is_new FROM call_sides GROUP BY number
),
sized AS (SELECT *, count(*) OVER (PARTITION BY number) AS degree FROM personal_contacts JOIN ages USING (number))
SELECT gone.number AS old_number, came.number AS new_number, count(*) AS overlap,
    count(*) / (gone.degree + came.degree - count(*)) AS similarity
FROM sized AS gone JOIN sized AS came USING (peer)
WHERE gone.is_old AND came.is_new
GROUP BY gone.number, came.number, gone.degree, came.degree
HAVING overlap > 2
QUALIFY row_number() OVER (PARTITION BY old_number ORDER BY similarity DESC, overlap DESC, new_number) = 1
