-- Bottom-up: items keep their base, classes and the total sum their items' bases.
WITH /*master*/, /*panel*/, /*frame*/, /*grid*/
SELECT g.date, g.level, g.tier, g.observed,
       CASE WHEN g.tier = 'item' THEN g.base
            WHEN g.tier = 'class' THEN COALESCE((SELECT SUM(i.base) FROM grid i WHERE i.tier = 'item' AND i.parent = g.level AND i.date = g.date), 0.0)
            ELSE COALESCE((SELECT SUM(i.base) FROM grid i WHERE i.tier = 'item' AND i.date = g.date), 0.0) END AS predicted_reconcil
FROM grid g
