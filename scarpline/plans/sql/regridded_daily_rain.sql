-- needs: daily_rain
WITH centres(year, axis, centre) AS (
    SELECT year, 'lat', lat FROM daily_rain UNION SELECT year, 'lon', lon FROM daily_rain
), gaps AS (
    SELECT *, centre - lag(centre) OVER along AS below, lead(centre) OVER along - centre AS above
    FROM centres WINDOW along AS (PARTITION BY year, axis ORDER BY centre)
), spans AS (
    SELECT year, axis, centre,
        centre - coalesce(below, above, 0.25) / 2 AS low,
        centre + coalesce(above, below, 0.25) / 2 AS high
    FROM gaps
), shares AS (
    SELECT year, axis, centre, quarters / 4 AS middle,
        greatest(low, middle - 0.125, if(axis = 'lat', -90, NULL)) AS start,
        least(high, middle + 0.125, if(axis = 'lat', 90, NULL)) AS stop,
        if(axis = 'lon', (stop - start) / 0.25,
            (sin(radians(stop)) - sin(radians(start))) / (sin(radians(least(middle + 0.125, 90)))
                - sin(radians(greatest(middle - 0.125, -90))))) AS share
    FROM spans, range(-1440, 1441) AS cells(quarters)
    WHERE start < stop AND share > 1e-9
), cells AS (
    SELECT day, northward.middle AS lat, eastward.middle AS lon,
        sum(rainfall * northward.share * eastward.share)
            / sum(northward.share * eastward.share) AS rainfall,
        sum(northward.share * eastward.share) AS coverage
    FROM daily_rain AS rain
    JOIN shares AS northward
        ON northward.year = rain.year AND northward.axis = 'lat' AND northward.centre = rain.lat
    JOIN shares AS eastward
        ON eastward.year = rain.year AND eastward.axis = 'lon' AND eastward.centre = rain.lon
    WHERE rainfall IS NOT NULL
    GROUP BY day, northward.middle, eastward.middle
)
SELECT *, if(count(*) OVER spell = 3, sum(rainfall) OVER spell, NULL) AS rainfall_3d_cum
FROM cells
WINDOW spell AS (PARTITION BY lat, lon ORDER BY day
    RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
