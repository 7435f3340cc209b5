WITH around AS (
    SELECT *, unnest(range(pixel_col - 1, pixel_col + 2)) AS at_col
    FROM (SELECT *, unnest(range(pixel_row - 1, pixel_row + 2)) AS at_row FROM dem_pixels)
)
SELECT p.pixel_row, p.pixel_col,
    CASE WHEN count(n.elevation) = 9 THEN sum(n.elevation::DOUBLE - p.elevation) END AS curvature
FROM around p LEFT JOIN dem_pixels n ON n.pixel_row = at_row AND n.pixel_col = at_col
GROUP BY p.pixel_row, p.pixel_col
