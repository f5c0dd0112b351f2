-- uses: item_fields
-- Past values, with their place among the items of their response that lie in its 24 hours.
SELECT subject AS sensor_id, pollutant_value, recorded_at, fetched_at, response_id, position, item,
       recorded_at BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at AS in_period,
       count(*) FILTER (recorded_at BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at)
           OVER (PARTITION BY delivery ORDER BY position) AS place
FROM item_fields
WHERE feed = 'measurements'
