-- uses: sale_events
WITH RECURSIVE subtrees(top, type_id) AS (
    SELECT type_id, type_id FROM item_type
    UNION
    SELECT top, child.type_id
    FROM subtrees
    JOIN item_type AS child ON child.parent_type_id = subtrees.type_id
), items AS (
    SELECT top, item_id FROM subtrees JOIN catalog_item USING (type_id)
)
SELECT
    node.type_id,
    (SELECT count(*) - 1 FROM subtrees WHERE type_id = node.type_id)::INTEGER AS ancestor_count,
    (SELECT count(*) FROM subtrees WHERE top = node.type_id) AS subtree_types,
    (SELECT count(*) FROM items WHERE top = node.type_id) AS item_count,
    (
        SELECT coalesce(sum(qty), 0)::BIGINT FROM items JOIN sale_events USING (item_id)
        WHERE top = node.type_id
    ) AS units
FROM item_type AS node
