-- needs: point_features
WITH judged AS (
    SELECT *, elevation + slope + aspect + twi + curvature + tpi + ndvi IS NULL AS lacks_terrain,
        rainfall + rainfall_3d_cum IS NULL AS lacks_rain
    FROM point_features
)
SELECT count(*) AS points,
    count(*) FILTER (year(event_date) NOT BETWEEN 2008 AND 2025) AS outside_years,
    count(*) FILTER (rainfall = 0) AS zero_rain,
    count(*) FILTER (rainfall > 0) AS wet,
    count(*) FILTER (rainfall IS NULL) AS null_rain,
    avg(rainfall) AS mean_rainfall,
    count(*) FILTER (lacks_terrain) AS without_terrain,
    count(*) FILTER (lacks_rain) AS without_rain,
    count(*) FILTER (lacks_terrain OR lacks_rain) AS dropped,
    count(*) FILTER (NOT (lacks_terrain OR lacks_rain) AND label = 1) AS slides,
    count(*) FILTER (NOT (lacks_terrain OR lacks_rain) AND label = 0) AS safe
FROM judged
