-- needs: adjacent_heights
WITH lit AS (
    SELECT pixel_row, pixel_col,
        1.5 * coalesce((east - west) / 2220, (east - own) / 1110, (own - west) / 1110) AS a,
        1.5 * coalesce((north - south) / 2220, (north - own) / 1110, (own - south) / 1110) AS b,
        CASE WHEN own IS NOT NULL
            THEN (a / 2 - b / 2 + sqrt(0.5)) / sqrt(a * a + b * b + 1) END AS light
    FROM adjacent_heights
)
SELECT pixel_row, pixel_col, light,
    CASE
        WHEN brightest - darkest > 1e-6 THEN (light - darkest) / (brightest - darkest)
        WHEN light IS NOT NULL THEN least(greatest(light, 0), 1)
    END AS shade
FROM (SELECT *, min(light) OVER () AS darkest, max(light) OVER () AS brightest FROM lit)
