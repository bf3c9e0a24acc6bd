SELECT event_id, year(ts) AS year, month(ts) AS month, day(ts) AS day, isodow(ts) - 1 AS day_of_week,
       CASE WHEN isfinite(value) THEN coalesce((value - low) / nullif(high - low, 0), 0) END AS value_scaled
FROM events, (SELECT min(value) AS low, max(value) AS high FROM events WHERE isfinite(value))
