-- Master rows in which no column is null.
WITH /*master*/
SELECT * FROM master
WHERE date IS NOT NULL AND item_nbr IS NOT NULL AND unit_sales IS NOT NULL AND onpromotion IS NOT NULL
  AND class IS NOT NULL AND perishable IS NOT NULL AND dcoilwtico IS NOT NULL AND type IS NOT NULL
  AND locale IS NOT NULL AND locale_name IS NOT NULL AND transferred IS NOT NULL
