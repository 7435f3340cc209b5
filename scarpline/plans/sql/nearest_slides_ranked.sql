-- needs: clean_events
WITH sites AS (
    SELECT latitude, longitude, min(event_id) AS event_id, count(*) AS events
    FROM clean_events GROUP BY latitude, longitude
), pairs AS (
    SELECT point_id, event_id, events,
        site.latitude AS event_latitude, site.longitude AS event_longitude,
        site.latitude - point.latitude AS rise, site.longitude - point.longitude AS run,
        sqrt(rise * rise + run * run) AS distance_deg
    FROM survey_points AS point, sites AS site
)
SELECT point_id,
    row_number() OVER (
        PARTITION BY point_id ORDER BY distance_deg, event_id, event_latitude, event_longitude
    )::INTEGER AS rank,
    event_id, event_latitude, event_longitude, events, distance_deg
FROM pairs
QUALIFY rank <= 5
