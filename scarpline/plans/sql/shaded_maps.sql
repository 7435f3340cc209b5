-- needs: risk_zones, hillshade
WITH colours (risk_class, r, g, b) AS (
    VALUES
        ('Very Low', 26, 150, 65),
        ('Low', 166, 217, 106),
        ('Moderate', 255, 255, 191),
        ('High', 253, 174, 97),
        ('Very High', 215, 25, 28)
), cells AS (
    SELECT layer, map_row, map_col, risk_class, coalesce(255 * shade, 255) AS grey
    FROM risk_zones
    LEFT JOIN hillshade ON pixel_row = 2 * map_row + 1 AND pixel_col = 2 * map_col + 1
)
SELECT layer, map_row, map_col, risk_class,
    coalesce(0.65e0 * r + 0.35e0 * grey, grey) AS red,
    coalesce(0.65e0 * g + 0.35e0 * grey, grey) AS green,
    coalesce(0.65e0 * b + 0.35e0 * grey, grey) AS blue
FROM cells LEFT JOIN colours USING (risk_class)
