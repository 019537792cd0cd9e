-- Shared codes of the panel's text and flag columns.
WITH /*master*/, /*panel*/,
v AS (
    SELECT DISTINCT 'level' AS col, level AS value FROM panel
    UNION SELECT DISTINCT 'tier', tier FROM panel
    UNION SELECT DISTINCT 'type', type FROM panel WHERE type IS NOT NULL
    UNION SELECT DISTINCT 'locale', locale FROM panel WHERE locale IS NOT NULL
    UNION SELECT DISTINCT 'locale_name', locale_name FROM panel WHERE locale_name IS NOT NULL
    UNION SELECT DISTINCT 'transferred', CAST(transferred AS VARCHAR) FROM panel WHERE transferred IS NOT NULL
)
SELECT col AS "column", value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS code
FROM v
