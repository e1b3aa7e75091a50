-- uses: sku_day_panel
WITH days AS (
    SELECT
        *,
        coalesce(web_price - min_competitor_price > 1e-6, false) AS undercut,
        sum(if(undercut, 0, 1)) OVER (PARTITION BY sku ORDER BY snapshot_date) AS breaks_so_far
    FROM sku_day_panel
)
SELECT
    sku,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*)::INTEGER AS day_count,
    sum(units)::BIGINT AS units,
    max((web_price - min_competitor_price) / web_price) AS max_gap
FROM days
WHERE undercut
GROUP BY sku, breaks_so_far
