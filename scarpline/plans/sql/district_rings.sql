-- needs: district_polygons
SELECT district_id, (place - 1)::INTEGER AS ring_no, name, parts[place][1] AS ring
FROM (SELECT *, generate_subscripts(parts, 1) AS place FROM district_polygons)
WHERE len(ring) > 0
