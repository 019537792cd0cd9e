-- Master rows with the four holiday columns replaced by codes fitted on the master table.
WITH /*master*/,
codes AS (
    SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS DOUBLE) AS code
    FROM (SELECT DISTINCT 'type' AS col, type AS value FROM master WHERE type IS NOT NULL
          UNION SELECT DISTINCT 'locale', locale FROM master WHERE locale IS NOT NULL
          UNION SELECT DISTINCT 'locale_name', locale_name FROM master WHERE locale_name IS NOT NULL
          UNION SELECT DISTINCT 'transferred', CAST(transferred AS VARCHAR) FROM master WHERE transferred IS NOT NULL)
)
SELECT m.date, m.item_nbr, m.unit_sales, m.onpromotion, m.class, m.perishable, m.dcoilwtico,
       (SELECT code FROM codes WHERE col = 'type' AND value = m.type) AS type,
       (SELECT code FROM codes WHERE col = 'locale' AND value = m.locale) AS locale,
       (SELECT code FROM codes WHERE col = 'locale_name' AND value = m.locale_name) AS locale_name,
       (SELECT code FROM codes WHERE col = 'transferred' AND value = CAST(m.transferred AS VARCHAR)) AS transferred
FROM master m
