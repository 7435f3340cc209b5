-- needs: district_rings, ring_edges, clean_events
WITH inside AS (
    SELECT DISTINCT district_id, x AS longitude, y AS latitude
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM clean_events)
    JOIN ring_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY district_id, ring_no, x, y
    HAVING count(*) FILTER ((y1 > y) != (y2 > y)
            AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
)
SELECT district_id, name, count(event_time) AS events,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT DISTINCT district_id, name FROM district_rings)
LEFT JOIN inside USING (district_id)
LEFT JOIN clean_events USING (longitude, latitude)
GROUP BY ALL
