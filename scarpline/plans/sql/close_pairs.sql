-- needs: clean_events
SELECT p.point_id, p.label, e.event_id,
    sqrt((p.latitude - e.latitude) * (p.latitude - e.latitude)
        + (p.longitude - e.longitude) * (p.longitude - e.longitude)) AS distance
FROM survey_points p
JOIN clean_events e ON e.latitude BETWEEN p.latitude - 0.06 AND p.latitude + 0.06
WHERE distance < 0.05e0
