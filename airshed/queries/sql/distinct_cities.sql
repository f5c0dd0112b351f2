-- uses: recent_silver
SELECT city, max(recorded_at) AS last_seen, count(*) AS reading_count
FROM recent_silver
GROUP BY city
