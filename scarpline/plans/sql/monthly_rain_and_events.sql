-- needs: daily_rain, clean_events
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    count(rainfall) AS readings,
    avg(rainfall) AS mean_rainfall,
    max(rainfall) AS max_rainfall,
    count(*) FILTER (is_event) AS events
FROM (
    SELECT day, rainfall, false AS is_event FROM daily_rain
    UNION ALL
    SELECT event_time::DATE, NULL, true FROM clean_events)
GROUP BY ALL
