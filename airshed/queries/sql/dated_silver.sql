-- uses: silver
-- Silver with the UTC date and the numbered clock hour of each reading.
SELECT *, (recorded_at AT TIME ZONE 'UTC')::DATE AS report_date,
       floor(epoch(recorded_at) / 3600)::BIGINT AS hour,
       latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
           AND NOT (latitude = 0 AND longitude = 0) AS is_placed
FROM silver
