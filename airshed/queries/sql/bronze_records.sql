-- uses: union_latest_history
SELECT * EXCLUDE (feed) FROM union_latest_history
