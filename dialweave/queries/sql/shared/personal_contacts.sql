-- uses: contacts degrees
-- The contacts that are left when hubs are removed.
SELECT *
FROM contacts
WHERE number IN (SELECT number FROM degrees WHERE degree <= 100)
  AND peer IN (SELECT number FROM degrees WHERE degree <= 100)
