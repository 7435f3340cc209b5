-- needs: adjacent_heights
SELECT pixel_row, pixel_col,
    degrees(atan(sqrt(gx * gx + gy * gy))) AS slope,
    CASE WHEN gx = 0 AND gy = 0 THEN 0 ELSE (degrees(atan2(-gx, -gy)) + 360) % 360 END AS aspect
FROM (
    SELECT *,
        CASE WHEN own IS NOT NULL THEN (east - west) / 2220 END AS gx,
        (north - south) / 2220 AS gy
    FROM adjacent_heights)
