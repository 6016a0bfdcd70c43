-- Chain root and depth per order by walking down from roots; orders on or into a cycle stay NULL.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT ON (order_id) order_id, order_id_prev FROM order_detail
), links AS (
    SELECT n.order_id, p.order_id AS parent FROM nodes n LEFT JOIN nodes p ON n.order_id_prev = p.order_id
), walk(order_id, root_id, depth) AS (
    SELECT order_id, order_id, 0 FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.order_id, w.root_id, w.depth + 1 FROM links l JOIN walk w ON l.parent = w.order_id
)
SELECT n.order_id, w.root_id, CAST(w.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN walk w ON n.order_id = w.order_id
