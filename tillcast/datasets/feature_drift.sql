-- uses: feature_cells
WITH counts AS (
    SELECT
        feature_name,
        round(value, 8) AS x,
        count(*) FILTER (snapshot_date < DATE '2024-06-30') AS history_rows,
        count(*) FILTER (snapshot_date = DATE '2024-06-30') AS test_rows,
        count(value) FILTER (snapshot_date < DATE '2024-06-30') AS history,
        count(value) FILTER (snapshot_date = DATE '2024-06-30') AS test
    FROM feature_cells
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        sum(history) OVER up_to / nullif(sum(history) OVER feature, 0)
            - sum(test) OVER up_to / nullif(sum(test) OVER feature, 0) AS gap
    FROM counts
    WINDOW feature AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY x)
)
SELECT
    feature_name,
    sum(history)::BIGINT AS history_count,
    sum(test)::BIGINT AS test_count,
    1 - sum(history) / nullif(sum(history_rows), 0) AS history_null_share,
    1 - sum(test) / nullif(sum(test_rows), 0) AS test_null_share,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
