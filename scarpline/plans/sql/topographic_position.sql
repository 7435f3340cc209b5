WITH around AS (
    SELECT *, unnest(range(-10, 11)) AS dc
    FROM (SELECT *, unnest(range(-10, 11)) AS dr FROM dem_pixels)
)
SELECT p.pixel_row, p.pixel_col,
    count(n.elevation)::INTEGER AS pixels,
    avg(n.elevation) AS mean_elevation,
    p.elevation - avg(n.elevation) AS tpi
FROM around p
LEFT JOIN dem_pixels n ON n.pixel_row = p.pixel_row + dr AND n.pixel_col = p.pixel_col + dc
WHERE dr * dr + dc * dc <= 100
GROUP BY p.pixel_row, p.pixel_col, p.elevation
