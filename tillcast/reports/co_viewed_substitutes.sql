-- uses: keyed_clicks, category_listings
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS view_count
    FROM (
        SELECT DISTINCT sku, page_view_id
        FROM keyed_clicks
        WHERE page_view_id IS NOT NULL AND sku IN (SELECT sku FROM catalog_item)
    )
), pairs AS (
    SELECT
        own.sku,
        other.sku AS substitute_sku,
        count(*) AS shared_views,
        count(*) / (own.view_count + other.view_count - count(*)) AS similarity
    FROM views AS own
    JOIN views AS other ON own.page_view_id = other.page_view_id AND own.sku <> other.sku
    GROUP BY own.sku, other.sku, own.view_count, other.view_count
), ranked AS (
    SELECT
        sku,
        row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, substitute_sku)::INT
            AS substitute_rank,
        * EXCLUDE (sku)
    FROM pairs
    QUALIFY substitute_rank <= 10
)
SELECT
    *,
    EXISTS (
        FROM category_listings AS own
        JOIN category_listings AS other USING (nav_category_id)
        WHERE own.sku = ranked.sku AND other.sku = ranked.substitute_sku
    ) AS same_category
FROM ranked
