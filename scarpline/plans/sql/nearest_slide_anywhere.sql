-- needs: clean_events
WITH pairs AS (
    SELECT point_id, label, event_id,
        slide.latitude AS event_latitude, slide.longitude AS event_longitude,
        slide.latitude - point.latitude AS rise, slide.longitude - point.longitude AS run,
        sqrt(rise * rise + run * run) AS distance_deg
    FROM survey_points AS point LEFT JOIN clean_events AS slide ON true
)
SELECT point_id, label, event_id, event_latitude, event_longitude, distance_deg,
    distance_deg * 111 AS distance_km
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY point_id ORDER BY distance_deg, event_id, event_latitude, event_longitude
) = 1
