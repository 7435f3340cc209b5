-- needs: clean_events, exclude_within_buffer
SELECT *, row_number() OVER (ORDER BY attempt) AS accepted_no
FROM (
    SELECT point_id, latitude, longitude, row_number() OVER (ORDER BY point_id) AS attempt
    FROM survey_points
    WHERE label = 0)
WHERE attempt <= 250 * (SELECT count(*) FROM clean_events)
    AND point_id IN (SELECT point_id FROM exclude_within_buffer)
QUALIFY accepted_no <= 5 * (SELECT count(*) FROM clean_events)
