-- uses: watched_visits
SELECT visit_id, subscriber, mac FROM watched_visits
