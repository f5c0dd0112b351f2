-- uses: silver
SELECT * FROM silver WHERE recorded_at >= TIMESTAMPTZ '2024-01-30 18:00:00+00'
