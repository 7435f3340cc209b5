-- needs: terrain_grid
WITH around AS (
    SELECT c.map_row, c.map_col, c.elevation AS own,
        e.elevation AS east, w.elevation AS west, n.elevation AS north, s.elevation AS south
    FROM terrain_grid c
    LEFT JOIN terrain_grid e ON e.map_row = c.map_row AND e.map_col = c.map_col + 1
    LEFT JOIN terrain_grid w ON w.map_row = c.map_row AND w.map_col = c.map_col - 1
    LEFT JOIN terrain_grid n ON n.map_row = c.map_row + 1 AND n.map_col = c.map_col
    LEFT JOIN terrain_grid s ON s.map_row = c.map_row - 1 AND s.map_col = c.map_col
), lit AS (
    SELECT map_row, map_col,
        1.5 * coalesce((east - west) / 4440, (east - own) / 2220, (own - west) / 2220) AS a,
        1.5 * coalesce((north - south) / 4440, (north - own) / 2220, (own - south) / 2220) AS b,
        (a / 2 - b / 2 + sqrt(0.5)) / sqrt(a * a + b * b + 1) AS light
    FROM around
)
SELECT map_row, map_col, light,
    CASE
        WHEN brightest - darkest > 1e-6 THEN (light - darkest) / (brightest - darkest)
        WHEN light IS NOT NULL THEN least(greatest(light, 0), 1)
    END AS shade
FROM (SELECT *, min(light) OVER () AS darkest, max(light) OVER () AS brightest FROM lit)
