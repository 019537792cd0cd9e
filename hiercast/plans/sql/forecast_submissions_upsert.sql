-- Latest non-null submission per level and date.
WITH /*frame_current*/
SELECT level, date, forecast_id, team, predictions, model, submitted_at FROM current
