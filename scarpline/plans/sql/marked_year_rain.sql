-- needs: rain_headers, region_reports
-- The region's events with the nearest reading in the file marked with their year, ties upward.
WITH served AS (
    SELECT *, regexp_extract(file_name, 'ind([0-9]{4})?', 1) AS digits
    FROM rain_headers
    WHERE ends_with(file_name, '.nc') AND digits != ''
    QUALIFY row_number() OVER (PARTITION BY digits ORDER BY file_name, file_id) = 1
), axes AS (
    SELECT file_id,
        list(DISTINCT lat) AS lats,
        list(DISTINCT lon) AS lons,
        list(DISTINCT time_offset) AS offsets
    FROM rain_cells
    GROUP BY file_id
), snapped AS (
    SELECT event_id, event_time::DATE AS event_day, latitude, longitude, event_title,
        file_id, variable_name, latitude + longitude IS NOT NULL AND epoch IS NOT NULL AS placed,
        list_max([{near: -abs(v - latitude), v: v} FOR v IN lats]).v AS lat,
        list_max([{near: -abs(v - longitude), v: v} FOR v IN lons]).v AS lon,
        list_max([{near: -abs(v - (event_time::DATE - epoch)), v: v} FOR v IN offsets]).v
            AS time_offset
    FROM region_reports
    JOIN served ON year(event_time) = TRY_CAST(digits AS INTEGER)
    LEFT JOIN axes USING (file_id)
)
SELECT s.*, CASE WHEN placed AND NOT isnan(rain_mm) THEN rain_mm END AS rain_mm
FROM snapped s LEFT JOIN rain_cells USING (file_id, lat, lon, time_offset)
