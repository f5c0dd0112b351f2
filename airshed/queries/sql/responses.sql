-- All four feeds in one table, with each response's outcome and items.
WITH landed AS (
    SELECT 'locations' AS feed, * RENAME (page_number AS subject) FROM api_locations
    UNION ALL SELECT 'latest', * FROM api_latest
    UNION ALL SELECT 'sensors', * FROM api_sensors
    UNION ALL SELECT 'measurements', * FROM api_measurements
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document FROM landed
)
SELECT feed, response_id, subject, fetched_at, row_number() OVER () AS delivery,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN json_type(document) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            WHEN json_array_length(document, '$.results') = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       json_extract(document, '$.results[*]') AS results
FROM documents
