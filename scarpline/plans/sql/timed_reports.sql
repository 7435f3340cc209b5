-- needs: readable_dates
SELECT r.*, d.event_time FROM slide_reports r LEFT JOIN readable_dates d USING (event_date)
