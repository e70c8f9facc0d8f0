-- uses: visits
-- Picture requests that show a known subscriber with a chat account.
SELECT visit_id, visit_ts, subscriber, regexp_extract(referrer, 'uin=([^&]*)', 1) AS account
FROM visits
WHERE subscriber NOT IN ('', 'none')
  AND (contains(host, 'sns.pic.example') OR contains(host, 'biz.pic.example'))
  AND NOT contains(referrer, 'uin=&')
  AND account <> ''
