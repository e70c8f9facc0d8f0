-- uses: personal_contacts
WITH RECURSIVE voters AS (
    SELECT number, peer FROM personal_contacts
    UNION ALL
    SELECT DISTINCT number, number FROM personal_contacts
),
chosen (iteration, number, choice, contacts) AS (
    SELECT DISTINCT 0, number, number, 0::BIGINT FROM voters
    UNION ALL
    SELECT iteration + 1, peer, first(choice ORDER BY votes DESC, choice), sum(votes)::BIGINT - 1
    FROM (SELECT iteration, peer, choice, count(*) AS votes FROM chosen JOIN voters USING (number) GROUP BY ALL)
    WHERE iteration < 10
    GROUP BY iteration, peer
)
SELECT number, contacts, min(number) OVER (PARTITION BY choice) AS community FROM chosen WHERE iteration = 10
