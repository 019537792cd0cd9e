-- Gap between each current parent forecast and the sum of its children's current forecasts.
WITH /*frame_current*/,
c AS (
    SELECT date, level, predictions,
           CASE WHEN level = 'total' THEN 'total' WHEN level LIKE '%item%' THEN 'item' ELSE 'class' END AS tier
    FROM current
),
k AS (
    SELECT date, CASE WHEN tier = 'item' THEN regexp_extract(level, '^(class_[0-9]+)-item_', 1) ELSE 'total' END AS parent,
           COUNT(*) AS children, SUM(predictions) AS children_sum
    FROM c WHERE tier <> 'total' GROUP BY 1, 2
)
SELECT c.date, c.level, COALESCE(k.children, 0) AS children, c.predictions AS parent_value,
       COALESCE(k.children_sum, 0.0) AS children_sum, c.predictions - COALESCE(k.children_sum, 0.0) AS gap
FROM c LEFT JOIN k ON k.date = c.date AND k.parent = c.level
WHERE c.tier <> 'item'
