-- needs: district_rings, ring_edges, risk_zones
WITH centres AS (
    SELECT DISTINCT map_row, map_col, (2 * map_col + 1) / 100 AS x, (2 * map_row + 1) / 100 AS y
    FROM risk_zones
), inside AS (
    SELECT DISTINCT district_id, map_row, map_col
    FROM centres JOIN ring_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY district_id, ring_no, map_row, map_col
    HAVING count(*) FILTER ((y1 > y) != (y2 > y)
            AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
)
SELECT district_id, layer, risk_class, name, count(*) AS cells,
    count(*) / sum(count(*)) OVER (PARTITION BY district_id, layer) AS share,
    avg(probability) AS mean_probability
FROM risk_zones
JOIN inside USING (map_row, map_col)
JOIN (SELECT DISTINCT district_id, name FROM district_rings) USING (district_id)
GROUP BY district_id, layer, risk_class, name
