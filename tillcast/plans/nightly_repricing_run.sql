-- uses: feature_history, scoring_feature_matrix
WITH past AS (
    SELECT * FROM feature_history WHERE snapshot_date < DATE '2024-06-30'
), test AS (
    SELECT * FROM feature_history WHERE snapshot_date = DATE '2024-06-30'
), days AS (
    SELECT count(*) FILTER (sales > 0) AS sellers, count(*) FILTER (sales IS NULL) AS candidates
    FROM past
    GROUP BY snapshot_date
)
SELECT
    'train' AS output_name,
    sum(sellers + least(sellers, candidates))::BIGINT AS row_count,
    (SELECT count(DISTINCT sku) FROM past WHERE sales > 0) AS sku_count
FROM days
UNION ALL SELECT 'test', count(*), count(DISTINCT sku) FROM test
UNION ALL SELECT 'error', count(DISTINCT sku), count(DISTINCT sku) FROM test
UNION ALL SELECT 'elasticity', 101 * count(*), count(DISTINCT sku) FROM scoring_feature_matrix
UNION ALL
SELECT 'optimal', count(DISTINCT sku), count(DISTINCT sku)
FROM scoring_feature_matrix
WHERE web_price IS NOT NULL AND base_price IS NOT NULL
