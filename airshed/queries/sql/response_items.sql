-- uses: responses
SELECT feed, response_id, subject, fetched_at, delivery,
       (generate_subscripts(results, 1) - 1)::INTEGER AS position, unnest(results) AS item
FROM responses
WHERE outcome = 'ok'
