-- needs: district_cell_areas, risk_zones
SELECT district_id, name, layer, risk_class, sum(area) AS area_km2,
    sum(area * probability) / sum(area) AS mean_probability,
    sum(area) / sum(sum(area)) OVER (PARTITION BY district_id, layer) AS share
FROM district_cell_areas JOIN risk_zones ON map_row = cell_row AND map_col = cell_col
WHERE per_degree = 50
GROUP BY district_id, name, layer, risk_class
