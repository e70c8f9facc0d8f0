-- uses: visits percent_decoded url_facts
SELECT visit_id, url_form.plain AS url_text, referrer_form.plain AS referrer_text,
    string_split(url, '/')[3] AS split_host, coalesce(parsed_host, '') AS parsed_host
FROM visits
LEFT JOIN url_facts USING (url)
LEFT JOIN percent_decoded AS url_form ON url_form.encoded = url
LEFT JOIN percent_decoded AS referrer_form ON referrer_form.encoded = referrer
