-- needs: rolling_antecedent_rain
SELECT year(day)::INTEGER AS year, *
FROM rolling_antecedent_rain
WHERE rainfall IS NOT NULL AND rainfall_3d_cum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year(day) ORDER BY rainfall DESC, day, lat, lon) = 1
