-- needs: area_weighted_cells
SELECT point_id, cell_row, cell_col,
    max(value) FILTER (band = 'elevation') AS elevation,
    max(value) FILTER (band = 'flow_accum') AS flow_accum,
    max(value) FILTER (band = 'ndvi') AS ndvi
FROM (
    SELECT point_id, floor(latitude * 40)::BIGINT AS cell_row,
        floor(longitude * 40)::BIGINT AS cell_col
    FROM survey_points
) LEFT JOIN (SELECT * FROM area_weighted_cells WHERE step = 25) USING (cell_row, cell_col)
GROUP BY point_id, cell_row, cell_col
