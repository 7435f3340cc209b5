-- needs: usable_readings
-- The nearest reading for each point's day and for the three days before, by scanning the axes.
WITH axes AS (
    SELECT year, list(DISTINCT lat) AS lats, list(DISTINCT lon) AS lons, list(DISTINCT day) AS days
    FROM usable_readings
    GROUP BY year
), wanted AS (
    SELECT *, event_date::DATE - days_back AS wanted_day
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS days_back FROM survey_points)
), snapped AS (
    SELECT point_id, days_back, year,
        list_min([{gap: abs(v - latitude), v: v} FOR v IN lats]).v AS lat,
        list_min([{gap: abs(v - longitude), v: v} FOR v IN lons]).v AS lon,
        list_min([{gap: abs(v - wanted_day), v: v} FOR v IN days]).v AS day
    FROM wanted LEFT JOIN axes ON year = year(wanted_day)
)
SELECT point_id, days_back, lat AS cell_lat, lon AS cell_lon, day AS rain_day,
    CASE WHEN year IS NULL THEN 0 ELSE r.rainfall END AS rainfall
FROM snapped LEFT JOIN usable_readings r USING (year, lat, lon, day)
