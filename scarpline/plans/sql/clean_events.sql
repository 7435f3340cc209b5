-- needs: region_reports
SELECT event_id, event_time, latitude, longitude, landslide_trigger, landslide_size
FROM region_reports
WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
