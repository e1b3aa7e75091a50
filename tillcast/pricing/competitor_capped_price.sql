-- uses: formula_price_sweep
WITH caps AS (
    SELECT item_id, median(price) AS price_cap
    FROM competitor_price
    WHERE price > 0 AND date_trunc('month', price_time) = DATE '2024-06-01'
    GROUP BY item_id
), compared AS (
    SELECT
        *,
        step = 0 OR price_cap IS NULL OR web_price <= price_cap + 1e-8 AS allowed,
        max(if(allowed, profit, NULL)) OVER item AS best_allowed,
        max(profit) OVER item - profit AS forgone_profit
    FROM formula_price_sweep
    LEFT JOIN caps USING (item_id)
    WINDOW item AS (PARTITION BY item_id)
)
SELECT item_id, price_cap, step, web_price, predicted_sales, profit, forgone_profit
FROM compared
WHERE allowed AND profit >= best_allowed - 1e-6
QUALIFY step = min(step) OVER (PARTITION BY item_id)
