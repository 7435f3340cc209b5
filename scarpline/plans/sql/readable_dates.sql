-- A date is readable if it parses and, written out again, gives the same text.
SELECT DISTINCT event_date, event_time
FROM (
    SELECT event_date, trim(event_date, ' ') AS text,
        coalesce(
            try_strptime(text, '%m/%d/%Y %I:%M:%S %p'),
            try_strptime(text, '%Y-%m-%d %H:%M:%S'),
            try_strptime(text, '%Y-%m-%d')) AS event_time
    FROM (SELECT event_date FROM slide_reports UNION SELECT event_date FROM added_reports))
WHERE year(event_time) BETWEEN 1 AND 9999
    AND text IN (
        strftime(event_time, '%m/%d/%Y %I:%M:%S %p'),
        strftime(event_time, '%Y-%m-%d %H:%M:%S'),
        strftime(event_time, '%Y-%m-%d'))
