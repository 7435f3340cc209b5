-- needs: lagged_lookups
SELECT point_id, event_date::DATE AS event_day,
    max(l.rainfall) FILTER (days_back = 0) AS rainfall,
    CASE WHEN count(l.rainfall) FILTER (days_back > 0) = 3
        THEN sum(l.rainfall) FILTER (days_back > 0) END AS rainfall_3d_cum
FROM survey_points JOIN lagged_lookups l USING (point_id)
GROUP BY point_id, event_day
