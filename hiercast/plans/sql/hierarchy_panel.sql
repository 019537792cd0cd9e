-- Item, class and total series per day in one long panel.
WITH /*master*/, /*panel*/
SELECT * FROM panel
