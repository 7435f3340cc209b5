-- needs: clean_events
WITH centres AS (
    SELECT pixel_row, pixel_col, (pixel_row + 0.5e0) / 100 AS y, (pixel_col + 0.5e0) / 100 AS x
    FROM dem_pixels
), reached AS (
    SELECT pixel_row, pixel_col, count(*) AS events, count(DISTINCT (latitude, longitude)) AS sites
    FROM centres
    JOIN clean_events ON latitude BETWEEN y - 0.06 AND y + 0.06
    WHERE sqrt((y - latitude) * (y - latitude) + (x - longitude) * (x - longitude)) < 0.05e0
    GROUP BY ALL
)
SELECT pixel_row, pixel_col,
    coalesce(r.events, 0) AS events, coalesce(r.sites, 0) AS sites, r.events IS NOT NULL AS excluded
FROM centres LEFT JOIN reached r USING (pixel_row, pixel_col)
