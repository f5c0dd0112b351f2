-- uses: responses
WITH attempts AS (
    SELECT DISTINCT feed, subject, response_id, fetched_at, outcome,
           outcome IN ('ok', 'empty') AS answered
    FROM responses
)
SELECT feed, subject, outcome, fetched_at AS failed_at,
       max(fetched_at) FILTER (answered) OVER (PARTITION BY feed, subject) AS last_answered_at,
       count(*) FILTER (NOT answered) OVER (PARTITION BY feed, subject) AS failures
FROM attempts
QUALIFY NOT answered AND row_number() OVER (
    PARTITION BY feed, subject ORDER BY fetched_at DESC, answered DESC, response_id DESC) = 1
