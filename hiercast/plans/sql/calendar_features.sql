-- Calendar attributes of every master-table date.
WITH /*master*/
SELECT DISTINCT date, CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, isodow(date) >= 6 AS is_weekend
FROM master
