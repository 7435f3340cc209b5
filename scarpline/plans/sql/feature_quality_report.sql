-- needs: training_matrix
SELECT label, feature, count(*) AS plots, count(*) - count(value) AS missing,
    count(*) FILTER (value = 0) AS zeros, avg(value) AS mean_value,
    count(*) FILTER (plot_id NOT IN (SELECT plot_id FROM training_matrix)) AS dropped,
    100 * count(*) FILTER (plot_id NOT IN (SELECT plot_id FROM training_matrix)) / count(*)
        AS dropped_percent
FROM field_plots
UNPIVOT INCLUDE NULLS (
    value FOR feature
    IN (rainfall, rainfall_3d_cum, elevation, slope, aspect, twi, curvature, tpi, ndvi))
GROUP BY label, feature
