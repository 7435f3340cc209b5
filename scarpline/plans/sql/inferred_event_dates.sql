WITH written AS (
    SELECT 'slide_reports' AS source, event_id, event_date FROM slide_reports
    UNION ALL SELECT 'added_reports', NULL, event_date FROM added_reports
), matched AS (
    SELECT *, unnest(regexp_extract(
        coalesce(trim(event_date, ' '), ''),
        '^([0-9]{1,4})([-/.])([0-9]{1,2})([-/.])([0-9]{1,4})'
            || '(?:[ T]([0-9]{2}):([0-5][0-9])(?::([0-5][0-9]))?( AM| PM)?)?$',
        ['a', 'mark', 'b', 'second_mark', 'c', 'hours', 'minutes', 'seconds', 'half']
    ))
    FROM written
), clocked AS (
    SELECT *, coalesce(TRY_CAST(hours AS INTEGER), 0) AS h,
        CASE
            WHEN mark <> second_mark THEN NULL
            WHEN coalesce(half, '') = '' AND h <= 23 THEN h
            WHEN half = ' AM' AND h BETWEEN 1 AND 12 THEN h % 12
            WHEN half = ' PM' AND h BETWEEN 1 AND 12 THEN h % 12 + 12
        END * 3600 + coalesce(TRY_CAST(minutes AS INTEGER), 0) * 60
            + coalesce(TRY_CAST(seconds AS INTEGER), 0) AS clock
    FROM matched
), readings AS (
    SELECT source, event_id, event_date, mark,
        CASE WHEN len(a) = 4 AND a <> '0000' AND len(c) <= 2
            THEN TRY_CAST(a || '-' || b || '-' || c AS DATE) + to_seconds(clock) END AS ymd,
        CASE WHEN len(c) = 4 AND c <> '0000' AND len(a) <= 2
            THEN TRY_CAST(c || '-' || a || '-' || b AS DATE) + to_seconds(clock) END AS mdy,
        CASE WHEN len(c) = 4 AND c <> '0000' AND len(a) <= 2
            THEN TRY_CAST(c || '-' || b || '-' || a AS DATE) + to_seconds(clock) END AS dmy
    FROM clocked
), decided AS (
    SELECT *, replace(CASE
        WHEN ymd IS NOT NULL THEN 'Y_M_D'
        WHEN mdy IS NULL AND dmy IS NULL THEN 'unreadable'
        WHEN dmy IS NULL THEN 'M_D_Y'
        WHEN mdy IS NULL OR count(dmy) OVER voters > count(mdy) OVER voters THEN 'D_M_Y'
        ELSE 'M_D_Y'
    END, '_', coalesce(mark, '')) AS date_format
    FROM readings
    WINDOW voters AS (PARTITION BY source, mark)
)
SELECT source, event_id, event_date,
    CASE date_format[1] WHEN 'Y' THEN ymd WHEN 'M' THEN mdy WHEN 'D' THEN dmy END AS event_time,
    date_format,
    count(*) OVER (PARTITION BY source, date_format) / count(*) OVER (PARTITION BY source)
        AS format_share
FROM decided
