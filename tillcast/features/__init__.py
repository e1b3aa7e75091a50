"""Per-SKU sales, price, size, competitor, category and click features."""
