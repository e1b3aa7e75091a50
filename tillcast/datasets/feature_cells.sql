-- The feature history in long form, gaps included.
-- uses: feature_history
SELECT snapshot_date, feature_name, value
FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date, sku))::DOUBLE FROM feature_history)
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE snapshot_date)))
