-- needs: rain_year_files
SELECT epoch + time_offset::INTEGER AS day, lat, lon, year,
    CASE
        WHEN isnan(rain_mm) THEN NULL
        WHEN rain_mm < 0 OR rain_mm > 1e10 THEN 0
        ELSE rain_mm
    END AS rainfall
FROM rain_cells JOIN rain_year_files USING (file_id)
WHERE status = 'ok'
