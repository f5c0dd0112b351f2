-- uses: history_items
SELECT * EXCLUDE (item, in_period, place) FROM history_items WHERE in_period AND place <= 50
