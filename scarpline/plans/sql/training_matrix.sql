SELECT plot_id, label,
    rainfall, rainfall_3d_cum, elevation, slope, aspect, twi, curvature, tpi, ndvi,
    rainfall_3d_cum * slope AS rain_slope_danger
FROM field_plots
WHERE rainfall + rainfall_3d_cum + elevation + slope + aspect + twi + curvature + tpi + ndvi
    IS NOT NULL
