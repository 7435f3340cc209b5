-- needs: point_rain_antecedent
SELECT label,
    count(*) AS points,
    count(*) FILTER (year(event_date) NOT BETWEEN 2008 AND 2025) AS outside_years,
    count(*) FILTER (rainfall = 0) AS zero_rain,
    count(*) FILTER (rainfall > 0) AS wet,
    count(*) - count(rainfall) AS null_rain,
    avg(rainfall) AS mean_rainfall,
    avg(rainfall_3d_cum) AS mean_3d_cum,
    zero_rain = points AS all_zero
FROM survey_points JOIN point_rain_antecedent USING (point_id)
GROUP BY label
