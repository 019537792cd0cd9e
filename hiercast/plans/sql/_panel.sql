panel AS (
    SELECT date, 'class_' || CAST(class AS VARCHAR) || '-item_' || CAST(item_nbr AS VARCHAR) AS level,
           'item' AS tier, class, unit_sales, onpromotion, CAST(perishable AS DOUBLE) AS perishable,
           dcoilwtico, type, locale, locale_name, transferred
    FROM master
    UNION ALL
    SELECT date, 'class_' || CAST(class AS VARCHAR), 'class', CAST(NULL AS INTEGER), SUM(unit_sales),
           AVG(onpromotion), AVG(CAST(perishable AS DOUBLE)), MAX(dcoilwtico), MAX(type), MAX(locale),
           MAX(locale_name), MAX(CAST(transferred AS INTEGER)) = 1
    FROM master GROUP BY date, class
    UNION ALL
    SELECT date, 'total', 'total', CAST(NULL AS INTEGER), SUM(unit_sales), AVG(onpromotion),
           AVG(CAST(perishable AS DOUBLE)), MAX(dcoilwtico), MAX(type), MAX(locale),
           MAX(locale_name), MAX(CAST(transferred AS INTEGER)) = 1
    FROM master GROUP BY date
)
