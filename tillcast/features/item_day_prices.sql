-- Each item's price setting at the start of each day.
-- uses: effective_settings, history_dates
SELECT * FROM effective_settings
JOIN history_dates ON moment <= snapshot_date
QUALIFY moment = max(moment) OVER (PARTITION BY item_id, snapshot_date)
