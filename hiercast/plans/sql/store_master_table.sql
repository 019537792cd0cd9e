-- The master table computed from store 12's sales rows only.
WITH /*master:store12*/
SELECT * FROM master
