-- needs: risk_zones, clean_events
WITH classes AS (
    SELECT layer, risk_class, count(DISTINCT (map_row, map_col)) AS cells, count(latitude) AS events
    FROM risk_zones
    LEFT JOIN clean_events ON map_row = floor(latitude * 50) AND map_col = floor(longitude * 50)
    GROUP BY ALL
)
SELECT layer, risk_class, cells, cells / sum(cells) OVER whole AS area_share,
    events, events / nullif(sum(events) OVER whole, 0) AS event_share,
    event_share / area_share AS frequency_ratio
FROM classes
WINDOW whole AS (PARTITION BY layer)
