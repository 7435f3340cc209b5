-- needs: daily_rain
SELECT day, lat, lon, rainfall,
    CASE WHEN count(rainfall) OVER earlier = 3
        THEN sum(rainfall) OVER earlier END AS rainfall_3d_cum
FROM daily_rain
WINDOW earlier AS (
    PARTITION BY lat, lon ORDER BY day
    RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
