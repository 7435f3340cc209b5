SELECT * EXCLUDE (text, parsed),
    CASE WHEN strftime(parsed, '%Y-%m-%d') = text AND year(parsed) > 0
        THEN parsed::DATE END AS epoch
FROM (
    SELECT *, left(trim(replace(time_units, 'days since ', ''), ' '), 10) AS text,
        try_strptime(text, '%Y-%m-%d') AS parsed
    FROM rain_files)
