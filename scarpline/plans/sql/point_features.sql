-- needs: sample_terrain_at_points, point_rain_antecedent
SELECT point_id, event_date, latitude, longitude, label,
    elevation, slope, aspect, twi, curvature, tpi, ndvi, rainfall, rainfall_3d_cum,
    t.complete AND rainfall IS NOT NULL AND rainfall_3d_cum IS NOT NULL AS complete
FROM survey_points
JOIN sample_terrain_at_points t USING (point_id)
JOIN point_rain_antecedent USING (point_id)
