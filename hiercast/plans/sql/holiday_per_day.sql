-- One holiday row per date: each column's first non-null value in stored order.
WITH /*master*/
SELECT date, type, locale, locale_name, description, transferred FROM hol_day
