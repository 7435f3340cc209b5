-- needs: regridded_daily_rain, rain_scenarios
WITH maxima AS (
    SELECT lat, lon, if(count(*) >= 90, max(rainfall), NULL) AS maximum
    FROM regridded_daily_rain GROUP BY lat, lon, year(day)
), fits AS (
    SELECT lat, lon, scenario, rainfall, count(maximum) AS years,
        count(*) FILTER (maximum > rainfall - 1e-6) AS years_reached, avg(maximum) AS mean_maximum,
        if(stddev_samp(maximum) > 1e-6, stddev_samp(maximum) * sqrt(6) / pi(), NULL) AS scale
    FROM maxima, rain_scenarios GROUP BY lat, lon, scenario, rainfall
), tails AS (
    SELECT *, mean_maximum - 0.5772156649015329e0 * scale AS peak,
        exp(-(rainfall - peak) / scale) AS tail
    FROM fits
)
-- For a small tail, the first terms of the series are more exact than the difference.
SELECT lat, lon, scenario, rainfall, years, years_reached, mean_maximum,
    if(tail < 1e-5, tail - tail * tail / 2, 1 - exp(-tail)) AS yearly_chance
FROM tails
