-- needs: marked_year_rain
SELECT event_id, event_day, latitude, longitude, file_id,
    CASE WHEN variable_name = 'RAINFALL' THEN rain_mm END AS daily_rainfall_mm
FROM marked_year_rain
