-- uses: effective_settings, history_dates
WITH periods AS (
    SELECT *, lead(moment) OVER (PARTITION BY item_id ORDER BY moment) AS superseded
    FROM effective_settings
), stretches AS (
    SELECT
        snapshot_date,
        item_id,
        discount,
        epoch_us(least(superseded, (snapshot_date - 1)::TIMESTAMP))
            - epoch_us(greatest(moment, (snapshot_date - 8)::TIMESTAMP)) AS micros
    FROM periods
    JOIN history_dates ON moment < snapshot_date - 1
)
SELECT
    snapshot_date,
    item_id,
    sum(micros) / 86400e6 AS covered_days,
    sum(discount * micros) / sum(micros) AS avg_discount_n
FROM stretches
WHERE micros > 0
GROUP BY ALL
