-- uses: customer_matches
SELECT DISTINCT guid, number FROM customer_matches
