-- needs: area_weighted_cells
WITH cells AS (
    SELECT cell_row, cell_col,
        max(value) FILTER (band = 'elevation') AS elevation,
        max(value) FILTER (band = 'flow_accum') AS flow,
        max(value) FILTER (band = 'ndvi') AS ndvi
    FROM area_weighted_cells
    WHERE step = 25
    GROUP BY cell_row, cell_col
    HAVING elevation IS NOT NULL
), offsets AS (
    SELECT *, cell_row + up AS other_row, cell_col + across AS other_col
    FROM cells, range(-10, 11) AS ups(up), range(-10, 11) AS acrosses(across)
    WHERE up * up + across * across <= 100
), around AS (
    SELECT cell_row, cell_col, elevation, flow, ndvi,
        (max(height) FILTER (up = 0 AND across = 1)
            - max(height) FILTER (up = 0 AND across = -1)) / 5550 AS eastward,
        (max(height) FILTER (up = 1 AND across = 0)
            - max(height) FILTER (up = -1 AND across = 0)) / 5550 AS northward,
        count(*) FILTER (abs(up) < 2 AND abs(across) < 2) AS block_cells,
        sum(height) FILTER (abs(up) < 2 AND abs(across) < 2) AS block_sum,
        avg(height) AS circle_mean
    FROM offsets
    JOIN (SELECT cell_row AS other_row, cell_col AS other_col, elevation AS height FROM cells)
        USING (other_row, other_col)
    GROUP BY cell_row, cell_col, elevation, flow, ndvi
)
SELECT cell_row, cell_col, elevation,
    degrees(atan(sqrt(eastward * eastward + northward * northward))) AS slope,
    if(slope = 0, 0, (degrees(atan2(eastward, northward)) + 180) % 360) AS aspect,
    CASE WHEN slope IS NOT NULL AND flow > 0
        THEN ln(flow / greatest(tan(radians(slope)), 0.001)) END AS twi,
    CASE WHEN block_cells = 9 THEN block_sum - 9 * elevation END AS curvature,
    elevation - circle_mean AS tpi,
    ndvi
FROM around
