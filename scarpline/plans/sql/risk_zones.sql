-- needs: gaussian_smooth, slope_aspect
SELECT layer, map_row, map_col, slope, elevation::DOUBLE AS elevation,
    CASE
        WHEN elevation > 5000 THEN NULL
        WHEN slope < 5 OR smoothed < 0 THEN 0
        WHEN smoothed > 1 THEN 1
        ELSE smoothed
    END AS probability,
    CASE
        WHEN probability IS NULL THEN 'Masked'
        WHEN probability < 0.15e0 THEN 'Very Low'
        WHEN probability < 0.30e0 THEN 'Low'
        WHEN probability < 0.45e0 THEN 'Moderate'
        WHEN probability < 0.60e0 THEN 'High'
        ELSE 'Very High'
    END AS risk_class
FROM gaussian_smooth
LEFT JOIN (SELECT * FROM dem_pixels JOIN slope_aspect USING (pixel_row, pixel_col))
    ON pixel_row = 2 * map_row + 1 AND pixel_col = 2 * map_col + 1
