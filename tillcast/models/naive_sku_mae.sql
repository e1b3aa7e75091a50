-- uses: feature_history
SELECT
    sku,
    coalesce(sum(sales), 0)::BIGINT AS total_sales,
    avg(abs(coalesce(sales_4n, 0) / 4 - coalesce(sales, 0))) AS mae,
    max(abs(coalesce(sales_4n, 0) / 4 - coalesce(sales, 0))) AS max_error
FROM (SELECT DISTINCT snapshot_date, sku, sales, sales_4n FROM feature_history)
GROUP BY sku
