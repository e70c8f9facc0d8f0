-- uses: contacts
SELECT number, count(*) AS degree FROM contacts GROUP BY number
