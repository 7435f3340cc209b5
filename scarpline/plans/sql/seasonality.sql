-- needs: region_reports
WITH dated AS (SELECT * FROM region_reports WHERE event_time IS NOT NULL)
SELECT 'month' AS section, month(event_time)::INTEGER AS position,
    strftime(event_time, '%b') AS item, count(*) AS events
FROM dated
GROUP BY ALL
UNION ALL
SELECT 'trigger', row_number() OVER (ORDER BY count(*) DESC, landslide_trigger)::INTEGER AS place,
    landslide_trigger, count(*)
FROM dated
WHERE landslide_trigger IS NOT NULL
GROUP BY landslide_trigger
QUALIFY place <= 5
