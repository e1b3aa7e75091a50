-- uses: competitor_price_stats
SELECT * FROM competitor_price_stats
