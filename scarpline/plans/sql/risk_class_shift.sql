-- needs: risk_zones
SELECT a.layer AS layer_a, b.layer AS layer_b, a.risk_class AS class_a, b.risk_class AS class_b,
    count(*) AS cells,
    count(*) / sum(count(*)) OVER (PARTITION BY a.layer, b.layer) AS share
FROM risk_zones a JOIN risk_zones b USING (map_row, map_col)
WHERE a.layer < b.layer
GROUP BY a.layer, b.layer, a.risk_class, b.risk_class
