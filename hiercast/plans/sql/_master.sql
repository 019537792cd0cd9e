records AS (
    SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_sales
),
cleaning AS (
    SELECT item_nbr, class, perishable FROM products WHERE family = 'CLEANING'
),
per_day AS (
    SELECT date, item_nbr,
           COALESCE(SUM(unit_sales), 0.0) AS unit_sales,
           AVG(CAST(onpromotion AS DOUBLE)) AS onpromotion
    FROM records WHERE item_nbr IN (SELECT item_nbr FROM cleaning) /*store_filter*/
    GROUP BY date, item_nbr
),
hol AS (
    SELECT *, row_number() OVER () AS rn FROM holiday_events
),
hol_day AS (
    SELECT date,
           arg_min(type, rn) FILTER (WHERE type IS NOT NULL) AS type,
           arg_min(locale, rn) FILTER (WHERE locale IS NOT NULL) AS locale,
           arg_min(locale_name, rn) FILTER (WHERE locale_name IS NOT NULL) AS locale_name,
           arg_min(description, rn) FILTER (WHERE description IS NOT NULL) AS description,
           arg_min(transferred, rn) FILTER (WHERE transferred IS NOT NULL) AS transferred
    FROM hol GROUP BY date
),
master AS (
    SELECT s.date, s.item_nbr, s.unit_sales, s.onpromotion, p.class, p.perishable, o.dcoilwtico,
           h.type, h.locale, h.locale_name, h.transferred
    FROM per_day s
    JOIN cleaning p ON p.item_nbr = s.item_nbr
    LEFT JOIN oil_prices o ON o.date = s.date
    LEFT JOIN hol_day h ON h.date = s.date
)
