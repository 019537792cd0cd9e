-- Rows per split and forecast status of every panel series.
WITH /*master*/, /*panel*/,
c AS (
    SELECT level, tier, COUNT(*) FILTER (WHERE date < DATE '2016-01-01') AS train_rows,
           COUNT(*) FILTER (WHERE date >= DATE '2016-01-01' AND date < DATE '2017-01-01') AS validation_rows,
           COUNT(*) FILTER (WHERE date >= DATE '2017-01-01') AS test_rows
    FROM panel GROUP BY level, tier
)
SELECT *, CASE WHEN train_rows > 0 AND test_rows > 0 THEN 'forecast'
               WHEN test_rows > 0 THEN 'skipped' ELSE 'no_test' END AS status
FROM c
