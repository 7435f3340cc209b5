-- needs: vegetation_index
WITH sources(band, per_degree, source_row, source_col, value) AS (
    SELECT 'elevation', 100, pixel_row, pixel_col, elevation::DOUBLE FROM dem_pixels
    UNION ALL SELECT 'flow_accum', 20, flow_row, flow_col, flow_accum::DOUBLE FROM flow_cells
    UNION ALL SELECT 'ndvi', 100, pixel_row, pixel_col, ndvi FROM vegetation_index
), around AS (
    SELECT point_id, per_degree,
        floor(latitude * per_degree)::BIGINT + up AS source_row,
        floor(longitude * per_degree)::BIGINT + across AS source_col,
        greatest(0, 1 - abs(latitude * per_degree - 0.5 - source_row))
            * greatest(0, 1 - abs(longitude * per_degree - 0.5 - source_col)) AS weight
    FROM survey_points, (VALUES (100), (20)) AS grids(per_degree),
        range(-1, 2) AS ups(up), range(-1, 2) AS acrosses(across)
), means AS (
    SELECT point_id, band, sum(weight * value) / sum(weight) AS value
    FROM around JOIN sources USING (per_degree, source_row, source_col)
    WHERE value IS NOT NULL AND weight > 1e-9
    GROUP BY point_id, band
)
SELECT point_id,
    max(value) FILTER (band = 'elevation') AS elevation,
    max(value) FILTER (band = 'flow_accum') AS flow_accum,
    max(value) FILTER (band = 'ndvi') AS ndvi
FROM survey_points LEFT JOIN means USING (point_id)
GROUP BY point_id
