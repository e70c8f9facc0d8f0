-- Visits with the referrer decoded, or null if it is not padded base64 of valid UTF-8.
SELECT *,
    CASE WHEN regexp_full_match(referrer_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
        THEN try(decode(from_base64(referrer_b64)))
    END AS referrer
FROM mobile_visits
