SELECT DISTINCT * FROM nav_category WHERE sku IS NOT NULL AND nav_category_id IS NOT NULL
