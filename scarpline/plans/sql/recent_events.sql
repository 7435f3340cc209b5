-- needs: timed_reports
SELECT event_id, event_time, latitude, longitude, count(*) OVER () AS recent_events
FROM timed_reports
WHERE year(event_time) BETWEEN 2020 AND 2024
