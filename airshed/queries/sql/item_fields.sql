-- uses: response_items
-- The fields that latest values, sensors and past values have in common.
WITH readings AS (
    SELECT *,
           CASE WHEN feed = 'latest' THEN json_extract(item, '$.latest') ELSE item END AS reading,
           json_extract_string(reading, '$.datetime') AS time_text
    FROM response_items
)
SELECT feed, response_id, subject, fetched_at, delivery, position, item,
       CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) END AS id,
       json_extract_string(item, '$.parameter.name') AS pollutant_type,
       CASE WHEN json_exists(item, '$.parameter.units')
            THEN json_extract_string(item, '$.parameter.units') ELSE '' END AS unit,
       CASE WHEN json_type(reading, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(reading, '$.value') AS DOUBLE) END AS pollutant_value,
       CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST(time_text AS TIMESTAMPTZ)
            WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(time_text AS TIMESTAMP) AT TIME ZONE 'UTC' END AS recorded_at
FROM readings
