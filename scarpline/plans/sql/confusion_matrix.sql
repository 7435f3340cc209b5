WITH outcomes AS (
    SELECT provider, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT provider FROM survey_points WHERE warning_score IS NOT NULL)
)
SELECT o.provider, o.label, o.prediction, count(p.point_id) AS points
FROM outcomes o
LEFT JOIN survey_points p
    ON p.provider IS NOT DISTINCT FROM o.provider
    AND p.label = o.label
    AND (p.warning_score > 0.5)::INTEGER = o.prediction
GROUP BY ALL
