-- needs: district_rings
SELECT district_id, ring_no, name, len(ring)::INTEGER AS vertices,
    list_avg([v[1] FOR v IN ring]) AS longitude,
    list_avg([v[2] FOR v IN ring]) AS latitude
FROM district_rings
WHERE latitude > (SELECT min(pixel_row) / 100 FROM dem_pixels)
    AND latitude < (SELECT (max(pixel_row) + 1) / 100 FROM dem_pixels)
    AND longitude > (SELECT min(pixel_col) / 100 FROM dem_pixels)
    AND longitude < (SELECT (max(pixel_col) + 1) / 100 FROM dem_pixels)
