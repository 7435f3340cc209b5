-- needs: marked_year_rain, slope_aspect
SELECT event_id, event_day, latitude, longitude, event_title, rain_mm AS daily_rainfall_mm,
    elevation::DOUBLE AS elevation_m, slope AS slope_deg, aspect AS aspect_deg
FROM marked_year_rain
JOIN dem_pixels ON pixel_row = floor(latitude * 100) AND pixel_col = floor(longitude * 100)
JOIN slope_aspect USING (pixel_row, pixel_col)
WHERE variable_name IN ('RAINFALL', 'rain', 'rf') AND rain_mm IS NOT NULL AND elevation IS NOT NULL
