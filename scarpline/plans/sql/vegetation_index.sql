-- needs: median_composite
SELECT pixel_row, pixel_col,
    median_b4 * 0.0000275e0 - 0.2e0 AS red,
    median_b5 * 0.0000275e0 - 0.2e0 AS nir,
    (nir - red) / nullif(nir + red, 0) AS ndvi
FROM median_composite
