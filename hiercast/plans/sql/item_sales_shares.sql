-- Historical share of each item in its class and in the total.
WITH /*master*/,
i AS (SELECT item_nbr, class, SUM(unit_sales) AS item_sales FROM master WHERE date < DATE '2017-01-01' GROUP BY item_nbr, class),
c AS (SELECT class, SUM(item_sales) AS class_sales FROM i GROUP BY class),
t AS (SELECT SUM(item_sales) AS total_sales FROM i)
SELECT i.item_nbr, i.class, i.item_sales, c.class_sales, t.total_sales,
       CASE WHEN c.class_sales <> 0 THEN i.item_sales / c.class_sales END AS share_of_class,
       CASE WHEN t.total_sales <> 0 THEN i.item_sales / t.total_sales END AS share_of_total
FROM i JOIN c USING (class) CROSS JOIN t
