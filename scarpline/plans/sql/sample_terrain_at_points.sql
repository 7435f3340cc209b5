-- needs: terrain_bands
SELECT *, elevation + slope + aspect + twi + curvature + tpi + ndvi IS NOT NULL AS complete
FROM (
    SELECT point_id,
        floor(latitude * 100)::BIGINT AS pixel_row, floor(longitude * 100)::BIGINT AS pixel_col
    FROM survey_points)
LEFT JOIN terrain_bands USING (pixel_row, pixel_col)
