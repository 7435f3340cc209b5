-- needs: grid_cell_means
-- Mirroring repeats the grid with a period of twice its size.
WITH sized AS (
    SELECT *,
        2 * (max(row_index) OVER whole + 1) AS rows,
        2 * (max(col_index) OVER whole + 1) AS cols
    FROM grid_cell_means
    WINDOW whole AS (PARTITION BY layer)
), taps AS (
    SELECT layer, map_row, map_col, exp(-(i * i + j * j) / 4.5e0) AS weight,
        (row_index + i + 6 * rows) % rows AS r, least(r, rows - 1 - r) AS at_row,
        (col_index + j + 6 * cols) % cols AS c, least(c, cols - 1 - c) AS at_col
    FROM (SELECT *, unnest(range(-6, 7)) AS j FROM (SELECT *, unnest(range(-6, 7)) AS i FROM sized))
)
SELECT t.layer, t.map_row, t.map_col,
    CASE WHEN count(mean_score) = 169 THEN sum(weight * mean_score) / sum(weight) END AS smoothed
FROM taps t
JOIN grid_cell_means m ON m.layer = t.layer AND row_index = at_row AND col_index = at_col
GROUP BY t.layer, t.map_row, t.map_col
