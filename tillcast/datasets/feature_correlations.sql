-- uses: feature_history
WITH numbered AS (
    SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (snapshot_date, sku))::DOUBLE
    FROM (SELECT * REPLACE (coalesce(sales, 0) AS sales) FROM feature_history)
), cells AS MATERIALIZED (
    SELECT * FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE line)))
)
SELECT
    a.name AS feature_a,
    b.name AS feature_b,
    count(a.value + b.value) AS pair_count,
    CASE
        WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
            AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
        THEN corr(a.value, b.value)
    END AS correlation
FROM cells AS a
JOIN cells AS b ON a.line = b.line AND a.name < b.name
GROUP BY ALL
