WITH imputed AS (
    SELECT plot_id, label,
        list_count([rainfall, rainfall_3d_cum, elevation, slope, aspect, twi, curvature, tpi, ndvi])
            AS measured,
        coalesce(rainfall, median(rainfall) OVER ()) AS rainfall,
        coalesce(rainfall_3d_cum, median(rainfall_3d_cum) OVER ()) AS rainfall_3d_cum,
        coalesce(elevation, median(elevation) OVER ()) AS elevation,
        coalesce(slope, median(slope) OVER ()) AS slope,
        coalesce(aspect, median(aspect) OVER ()) AS aspect,
        coalesce(twi, median(twi) OVER ()) AS twi,
        coalesce(curvature, median(curvature) OVER ()) AS curvature,
        coalesce(tpi, median(tpi) OVER ()) AS tpi,
        coalesce(ndvi, median(ndvi) OVER ()) AS ndvi
    FROM field_plots
)
SELECT * EXCLUDE (measured),
    (list_count([rainfall, rainfall_3d_cum, elevation, slope, aspect, twi, curvature, tpi, ndvi])
        - measured)::INTEGER AS filled
FROM imputed
