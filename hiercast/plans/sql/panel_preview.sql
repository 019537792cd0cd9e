-- First five panel rows by level, then date.
WITH /*master*/, /*panel*/
SELECT date, level, unit_sales FROM panel ORDER BY level, date LIMIT 5
