-- needs: region_reports
WITH marked AS (
    SELECT file_id, file_name,
        CASE WHEN ends_with(file_name, '.nc')
            THEN TRY_CAST(regexp_extract(file_name, 'ind([0-9]{4})?', 1) AS INTEGER) END AS year,
        year IS NOT NULL AND row_number() OVER (PARTITION BY year ORDER BY file_name, file_id) = 1
            AS serves
    FROM rain_files
)
SELECT m.*, count(event_time) FILTER (serves) AS events
FROM marked m LEFT JOIN region_reports ON year(event_time) = m.year
GROUP BY ALL
