-- needs: close_pairs
SELECT point_id, event_date, latitude, longitude
FROM survey_points
WHERE label = 0 AND point_id NOT IN (SELECT point_id FROM close_pairs)
