-- needs: terrain_grid, rain_scenarios
SELECT s.scenario, map_row, map_col, s.rainfall, s.rainfall_3d_cum,
    elevation, slope, aspect, twi, curvature, tpi, ndvi,
    s.rainfall_3d_cum * slope AS rain_slope_danger
FROM (SELECT *, unnest((SELECT list(r) FROM rain_scenarios r)) AS s FROM terrain_grid)
