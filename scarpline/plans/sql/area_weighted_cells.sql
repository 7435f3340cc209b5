-- needs: vegetation_index
WITH sources(band, size, source_row, source_col, value) AS (
    SELECT 'elevation', 10, pixel_row, pixel_col, elevation::DOUBLE FROM dem_pixels
    UNION ALL SELECT 'flow_accum', 50, flow_row, flow_col, flow_accum::DOUBLE FROM flow_cells
    UNION ALL SELECT 'ndvi', 10, pixel_row, pixel_col, ndvi FROM vegetation_index
), pieces AS (
    SELECT step, band, value,
        floor((size * source_row - south) / step)::BIGINT + up AS cell_row,
        floor((size * source_col - west) / step)::BIGINT + across AS cell_col,
        least(size * (source_row + 1), south + step * (cell_row + 1))
            - greatest(size * source_row, south + step * cell_row) AS height,
        least(size * (source_col + 1), west + step * (cell_col + 1))
            - greatest(size * source_col, west + step * cell_col) AS width
    FROM sources, (VALUES (25, 0, 0), (8, 3, 5)) AS grids(step, south, west),
        range(8) AS ups(up), range(8) AS acrosses(across)
    WHERE value IS NOT NULL
)
SELECT step, band, cell_row, cell_col,
    sum(value * height * width) / sum(height * width) AS value,
    sum(height * width)::DOUBLE / (step * step) AS coverage
FROM pieces
WHERE height > 0 AND width > 0
GROUP BY step, band, cell_row, cell_col
