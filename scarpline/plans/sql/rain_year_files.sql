-- needs: rain_headers
WITH chosen AS (
    SELECT y.year::INTEGER AS year, h.*, [upper(name) FOR name IN dimension_names] AS names
    FROM range(2008, 2026) y (year)
    LEFT JOIN rain_headers h ON ends_with(file_name, '.nc') AND contains(file_name, y.year::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY y.year ORDER BY file_name, file_id) = 1
)
SELECT year, file_id, epoch,
    CASE
        WHEN file_id IS NULL THEN 'no_file'
        WHEN (upper(variable_name) IN ('RAINFALL', 'RAIN', 'RF', 'PRECIP', 'PR')) IS NOT TRUE
            THEN 'bad_variable'
        WHEN (list_has_any(names, ['LATITUDE', 'LAT']) AND list_has_any(names, ['LONGITUDE', 'LON'])
            AND list_has_any(names, ['TIME', 'DATE', 'T'])) IS NOT TRUE THEN 'bad_dimensions'
        WHEN epoch IS NULL THEN 'bad_units'
        ELSE 'ok'
    END AS status
FROM chosen
