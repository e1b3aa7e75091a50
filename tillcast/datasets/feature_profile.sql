-- uses: feature_cells
SELECT
    snapshot_date,
    feature_name,
    count(value) AS filled_count,
    count(*) - count(value) AS null_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    median(value) AS median_value
FROM feature_cells
GROUP BY ALL
