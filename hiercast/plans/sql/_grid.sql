levels AS (SELECT DISTINCT level, tier FROM frame),
dates AS (SELECT DISTINCT date FROM frame),
tree AS (
    SELECT l.level, l.tier,
           CASE WHEN l.tier = 'item' THEN regexp_extract(l.level, '^(class_[0-9]+)-item_', 1)
                WHEN l.tier = 'class' THEN 'total' END AS parent
    FROM levels l
),
kept AS (
    SELECT t.* FROM tree t
    WHERE t.tier <> 'item' OR t.parent IN (SELECT level FROM levels)
),
grid AS (
    SELECT d.date, k.level, k.tier, k.parent, f.actual IS NOT NULL AS observed,
           COALESCE(f.actual, 0.0) AS actual, COALESCE(f.base, 0.0) AS base
    FROM kept k CROSS JOIN dates d
    LEFT JOIN frame f ON f.level = k.level AND f.date = d.date
)
