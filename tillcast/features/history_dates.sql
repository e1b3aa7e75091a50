-- The 61 days before the run day.
SELECT DATE '2024-07-01' - days_back::INTEGER AS snapshot_date
FROM generate_series(1, 61) AS offsets(days_back)
