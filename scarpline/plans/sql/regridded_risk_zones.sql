-- needs: risk_zones
WITH pieces AS (
    SELECT layer, risk_class,
        floor(20 * map_row / 25)::BIGINT + up AS cell_row,
        floor(20 * map_col / 25)::BIGINT + across AS cell_col,
        least(20 * (map_row + 1), 25 * (cell_row + 1)) - greatest(20 * map_row, 25 * cell_row)
            AS height,
        least(20 * (map_col + 1), 25 * (cell_col + 1)) - greatest(20 * map_col, 25 * cell_col)
            AS width
    FROM risk_zones, range(2) AS ups(up), range(2) AS acrosses(across)
), classes AS (
    SELECT layer, cell_row, cell_col, risk_class, sum(height * width)::DOUBLE AS area,
        list_position(['Masked', 'Very Low', 'Low', 'Moderate', 'High', 'Very High'], risk_class)
            AS level
    FROM pieces
    WHERE height > 0 AND width > 0
    GROUP BY layer, cell_row, cell_col, risk_class
)
SELECT layer, cell_row, cell_col,
    first(risk_class ORDER BY area DESC, level DESC) AS risk_class,
    max(area) / sum(area) AS share,
    arg_max(risk_class, level) AS worst_class,
    sum(area) / 625 AS coverage
FROM classes
GROUP BY layer, cell_row, cell_col
