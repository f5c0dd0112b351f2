-- uses: indexed_city_readings
WITH buckets AS (
    SELECT city, floor(epoch(recorded_at) / 600)::BIGINT AS bucket, avg(aqi_value) AS mean
    FROM indexed_city_readings
    GROUP BY ALL
), spans AS (
    SELECT *, lead(bucket) OVER in_time AS next_bucket, lead(mean) OVER in_time AS next_mean
    FROM buckets
    WINDOW in_time AS (PARTITION BY city ORDER BY bucket)
), gaps AS (
    SELECT *, unnest(range(bucket + 1, next_bucket)) AS gap
    FROM spans
    WHERE next_bucket - bucket <= 6
)
SELECT city, to_timestamp(bucket * 600) AS time_bucket, mean AS aqi_value, false AS filled
FROM buckets
UNION ALL
SELECT city, to_timestamp(gap * 600),
       mean + (next_mean - mean) * (gap - bucket) / (next_bucket - bucket), true
FROM gaps
