-- needs: slope_aspect, wetness_index, terrain_curvature, topographic_position, vegetation_index
SELECT pixel_row, pixel_col,
    elevation::DOUBLE AS elevation, slope, aspect, twi, curvature, tpi, ndvi
FROM dem_pixels
JOIN slope_aspect USING (pixel_row, pixel_col)
JOIN wetness_index USING (pixel_row, pixel_col)
JOIN terrain_curvature USING (pixel_row, pixel_col)
JOIN topographic_position USING (pixel_row, pixel_col)
LEFT JOIN vegetation_index USING (pixel_row, pixel_col)
