SELECT p.pixel_row, p.pixel_col, p.elevation::DOUBLE AS own,
    e.elevation::DOUBLE AS east, w.elevation::DOUBLE AS west,
    n.elevation::DOUBLE AS north, s.elevation::DOUBLE AS south
FROM dem_pixels p
LEFT JOIN dem_pixels e ON e.pixel_row = p.pixel_row AND e.pixel_col = p.pixel_col + 1
LEFT JOIN dem_pixels w ON w.pixel_row = p.pixel_row AND w.pixel_col = p.pixel_col - 1
LEFT JOIN dem_pixels n ON n.pixel_row = p.pixel_row + 1 AND n.pixel_col = p.pixel_col
LEFT JOIN dem_pixels s ON s.pixel_row = p.pixel_row - 1 AND s.pixel_col = p.pixel_col
