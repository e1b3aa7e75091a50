-- uses: feature_history
SELECT
    snapshot_date,
    if(sales > 0, 'positive', 'zero') AS segment,
    count(*) AS row_count,
    avg(abs(coalesce(sales_4n, 0) / 4 - coalesce(sales, 0))) AS mae,
    avg(coalesce(sales_4n, 0) / 4 - coalesce(sales, 0)) AS bias
FROM feature_history
WHERE coalesce(sales, 0) >= 0
GROUP BY ALL
