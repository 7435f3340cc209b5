-- needs: point_features
SELECT label, count(*) AS points,
    points - count(elevation + slope + aspect + twi + curvature + tpi + ndvi) AS without_terrain,
    points - count(rainfall + rainfall_3d_cum) AS without_rain,
    count(*) FILTER (NOT complete) AS dropped,
    100 * dropped / points AS dropped_percent
FROM point_features
GROUP BY label
