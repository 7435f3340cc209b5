-- needs: district_cell_areas, slope_aspect
SELECT district_id, name, sum(area) AS area_km2,
    sum(if(elevation IS NULL, 0, area)) / sum(area) AS mapped_share,
    sum(area * elevation) / sum(area) FILTER (elevation IS NOT NULL) AS mean_elevation,
    sum(area * slope) / sum(area) FILTER (slope IS NOT NULL) AS mean_slope,
    sum(if(slope < 5, area, 0)) / sum(area) FILTER (slope IS NOT NULL) AS flat_share,
    sum(if(elevation > 5000, area, 0)) / sum(area) FILTER (elevation IS NOT NULL) AS alpine_share
FROM district_cell_areas
LEFT JOIN (SELECT * FROM dem_pixels JOIN slope_aspect USING (pixel_row, pixel_col))
    ON pixel_row = cell_row AND pixel_col = cell_col
WHERE per_degree = 100
GROUP BY district_id, name
