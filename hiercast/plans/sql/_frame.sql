current AS (
    SELECT * FROM (SELECT DISTINCT * FROM team_forecasts WHERE predictions IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY level, date ORDER BY submitted_at DESC, forecast_id DESC) = 1
),
frame AS (
    SELECT c.date, c.level,
           CASE WHEN c.level = 'total' THEN 'total' WHEN c.level LIKE '%item%' THEN 'item' ELSE 'class' END AS tier,
           p.unit_sales AS actual, c.predictions AS base
    FROM current c JOIN panel p ON p.level = c.level AND p.date = c.date
    WHERE c.date >= DATE '2017-01-01'
)
