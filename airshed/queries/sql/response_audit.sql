-- uses: responses
WITH distinct_responses AS (
    SELECT feed, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, outcome, response_id,
           count(*) AS copies, max(CASE WHEN outcome = 'ok' THEN len(results) ELSE 0 END) AS items
    FROM responses
    GROUP BY ALL
)
SELECT feed, fetch_date, outcome, count(*) AS responses,
       sum(copies - 1)::BIGINT AS extra_copies, sum(items)::BIGINT AS item_count
FROM distinct_responses
GROUP BY ALL
