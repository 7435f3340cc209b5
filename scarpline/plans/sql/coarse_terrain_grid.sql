-- needs: terrain_bands
SELECT (pixel_row - 4) // 8 AS grid_row, (pixel_col - 4) // 8 AS grid_col,
    pixel_row / 100 AS latitude, pixel_col / 100 AS longitude,
    coalesce(elevation, median(elevation) OVER ()) AS elevation,
    coalesce(slope, median(slope) OVER ()) AS slope,
    coalesce(aspect, median(aspect) OVER ()) AS aspect,
    coalesce(twi, median(twi) OVER ()) AS twi,
    coalesce(curvature, median(curvature) OVER ()) AS curvature,
    coalesce(tpi, median(tpi) OVER ()) AS tpi,
    coalesce(ndvi, median(ndvi) OVER ()) AS ndvi
FROM terrain_bands
WHERE (pixel_row - 4) % 8 = 0 AND (pixel_col - 4) % 8 = 0
