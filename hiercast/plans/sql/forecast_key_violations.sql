-- Keys with more than one distinct submission.
WITH s AS (SELECT DISTINCT * FROM team_forecasts)
SELECT level, date, COUNT(*) AS submissions, COUNT(DISTINCT predictions) AS distinct_values,
       COUNT(*) FILTER (WHERE predictions IS NULL) AS null_values
FROM s GROUP BY level, date HAVING COUNT(*) > 1
