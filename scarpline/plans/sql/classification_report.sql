-- needs: confusion_matrix
WITH classes AS (
    SELECT provider, class,
        sum(points) FILTER (label = class AND prediction = class) AS hits,
        sum(points) FILTER (label = class)::BIGINT AS n,
        coalesce(hits / nullif(sum(points) FILTER (prediction = class), 0), 0) AS p,
        coalesce(hits / nullif(n, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM confusion_matrix)
    GROUP BY provider, class
)
SELECT provider, ['Safe', 'Landslide'][class + 1] AS item,
    p AS precision, r AS recall, f AS f1, n AS support
FROM classes
UNION ALL
SELECT provider, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY provider
UNION ALL
SELECT provider, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM classes GROUP BY provider
UNION ALL
SELECT provider, 'weighted avg',
    sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY provider
