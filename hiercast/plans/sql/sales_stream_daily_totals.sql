-- Daily totals per store over distinct records.
WITH r AS (SELECT DISTINCT * FROM daily_sales)
SELECT date, store_nbr, COUNT(*) AS records, COALESCE(SUM(unit_sales), 0.0) AS unit_sales,
       COUNT(*) FILTER (WHERE unit_sales < 0) AS returns
FROM r GROUP BY date, store_nbr
