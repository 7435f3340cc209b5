-- needs: timed_reports
SELECT country_name, admin_division_name,
    count(*) AS reports,
    count(DISTINCT event_id) AS distinct_events,
    count(*) - count(event_date) AS null_dates,
    count(event_date) - count(event_time) AS unreadable_dates,
    count(*) - count(latitude + longitude) AS null_coordinates,
    count(event_time) FILTER (latitude + longitude IS NOT NULL) AS usable
FROM timed_reports
GROUP BY ALL
