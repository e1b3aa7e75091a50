-- uses: formula_price_sweep
SELECT item_id, sku, step, base_price, web_price, predicted_sales, profit, current_profit
FROM formula_price_sweep
JOIN (
    SELECT item_id, max(profit) AS best_profit, arg_min(profit, step) AS current_profit
    FROM formula_price_sweep
    GROUP BY item_id
) USING (item_id)
WHERE profit >= best_profit - 1e-6
QUALIFY step = min(step) OVER (PARTITION BY item_id)
