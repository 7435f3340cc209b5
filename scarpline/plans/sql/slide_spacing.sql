-- needs: clean_events
WITH sites AS (
    SELECT latitude, longitude, min(event_id) AS event_id, count(*) AS events
    FROM clean_events GROUP BY latitude, longitude
), pairs AS (
    SELECT own.*, other.event_id AS neighbour_id,
        other.latitude - own.latitude AS rise, other.longitude - own.longitude AS run,
        sqrt(rise * rise + run * run) AS distance_deg
    FROM sites AS own
    LEFT JOIN sites AS other ON other.latitude != own.latitude OR other.longitude != own.longitude
)
SELECT latitude, longitude, event_id, events, neighbour_id, distance_deg,
    coalesce(distance_deg >= 0.05e0, true) AS is_isolated
FROM pairs
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_deg, neighbour_id) = 1
