-- uses: feature_history
WITH labelled AS (
    SELECT if(snapshot_date = DATE '2024-06-30', 'test', 'history') AS split_name, *
    FROM feature_history
), medians AS (
    SELECT split_name, median(COLUMNS(* EXCLUDE (split_name, snapshot_date, sku))::DOUBLE)
    FROM labelled
    GROUP BY split_name
)
SELECT
    split_name,
    snapshot_date,
    sku,
    coalesce(r.sales, 0)::DOUBLE AS sales,
    coalesce(r.sales_n, m.sales_n) AS sales_n,
    coalesce(r.sales_2n, m.sales_2n) AS sales_2n,
    coalesce(r.sales_3n, m.sales_3n) AS sales_3n,
    coalesce(r.sales_4n, m.sales_4n) AS sales_4n,
    coalesce(r.base_price, m.base_price) AS base_price,
    coalesce(r.web_price, m.web_price) AS web_price,
    coalesce(r.start_price, m.start_price) AS start_price,
    coalesce(r.width_cm, m.width_cm) AS width_cm,
    coalesce(r.height_cm, m.height_cm) AS height_cm,
    coalesce(r.depth_cm, m.depth_cm) AS depth_cm,
    coalesce(r.weight_kg, m.weight_kg) AS weight_kg,
    coalesce(r.volume_liter, m.volume_liter) AS volume_liter,
    coalesce(r.day_of_week, m.day_of_week) AS day_of_week,
    coalesce(r.competitor_qty, m.competitor_qty) AS competitor_qty,
    coalesce(r.min_competitor_price, m.min_competitor_price) AS min_competitor_price,
    coalesce(r.avg_competitor_price, m.avg_competitor_price) AS avg_competitor_price,
    coalesce(r.max_competitor_price, m.max_competitor_price) AS max_competitor_price,
    coalesce(r.peer_qty, m.peer_qty) AS peer_qty,
    coalesce(r.views_qty, m.views_qty) AS views_qty,
    coalesce(r.cart_qty, m.cart_qty) AS cart_qty
FROM labelled AS r
JOIN medians AS m USING (split_name)
