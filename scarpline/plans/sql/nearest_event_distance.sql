-- needs: close_pairs
SELECT point_id, label,
    first(event_id ORDER BY distance, event_id) AS event_id,
    min(distance) AS distance_deg,
    min(distance) * 111 AS distance_km,
    count(*) AS events_within
FROM close_pairs
GROUP BY point_id, label
