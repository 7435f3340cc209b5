-- needs: rain_headers
SELECT file_id,
    count(lat) AS cells,
    count(DISTINCT lat) AS lats,
    count(DISTINCT lon) AS lons,
    count(DISTINCT time_offset) AS days,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
    epoch + min(time_offset)::INTEGER AS first_day,
    epoch + max(time_offset)::INTEGER AS last_day,
    coalesce(max(time_offset) - min(time_offset) + 1 - days, 0) AS missing_days,
    count(lat) FILTER (rain_mm IS NULL OR isnan(rain_mm)) AS masked,
    count(lat) FILTER (NOT isnan(rain_mm) AND (rain_mm < 0 OR rain_mm > 1e10)) AS fill_values
FROM rain_headers LEFT JOIN rain_cells USING (file_id)
GROUP BY file_id, epoch
