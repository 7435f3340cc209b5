-- needs: readable_dates, timed_reports
SELECT a.*,
    CASE
        WHEN d.event_time IS NULL OR a.latitude IS NULL OR a.longitude IS NULL THEN 'rejected'
        WHEN EXISTS (
            SELECT 1 FROM timed_reports r
            WHERE r.event_time::DATE = d.event_time::DATE
                AND r.latitude = a.latitude AND r.longitude = a.longitude
                AND r.event_title IS NOT DISTINCT FROM a.event_title) THEN 'known'
        ELSE 'inserted'
    END AS status
FROM (SELECT *, count(*) AS copies FROM added_reports GROUP BY ALL) a
LEFT JOIN readable_dates d USING (event_date)
