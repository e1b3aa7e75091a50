-- uses: keyed_clicks
SELECT action_object, key_status, sku, count(*) AS row_count FROM keyed_clicks GROUP BY ALL
