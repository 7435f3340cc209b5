-- The area from the rank sum of the positives, tied scores sharing their mean rank.
WITH ranked AS (
    SELECT provider, label,
        rank() OVER (PARTITION BY provider ORDER BY warning_score)
            + (count(*) OVER (PARTITION BY provider, warning_score) - 1) / 2 AS mean_rank
    FROM survey_points
    WHERE warning_score IS NOT NULL
), areas AS (
    SELECT provider,
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mean_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY provider
)
SELECT *, avg(auc) OVER () AS auc_mean, stddev_pop(auc) OVER () AS auc_std FROM areas
