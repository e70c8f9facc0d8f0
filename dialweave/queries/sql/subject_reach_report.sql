-- uses: contacts degrees subjects cases
SELECT subject, caseid,
    count(DISTINCT own.peer) AS contacts,
    count(DISTINCT own.peer) FILTER (degree > 100) AS hub_contacts,
    count(DISTINCT onward.peer) FILTER (onward.peer <> subject) AS second_degree
FROM subjects
LEFT JOIN cases USING (subject)
LEFT JOIN contacts AS own ON own.number = subject
LEFT JOIN degrees ON degrees.number = own.peer
LEFT JOIN contacts AS onward ON onward.number = CASE WHEN degree <= 100 THEN own.peer END
GROUP BY subject, caseid
