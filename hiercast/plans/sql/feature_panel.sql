-- Panel rows with split labels and lags restarting in each split.
WITH /*master*/, /*panel*/,
s AS (
    SELECT *, CASE WHEN date < DATE '2016-01-01' THEN 'train'
                   WHEN date < DATE '2017-01-01' THEN 'validation' ELSE 'test' END AS split
    FROM panel
)
SELECT *, lag(unit_sales, 1) OVER w AS unit_sales_shift1, lag(unit_sales, 2) OVER w AS unit_sales_shift2,
       lag(unit_sales, 7) OVER w AS unit_sales_shift7
FROM s WINDOW w AS (PARTITION BY level, split ORDER BY date)
