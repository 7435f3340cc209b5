-- needs: terrain_bands, wetness_index
WITH cells AS (
    SELECT factor,
        floor(pixel_row / factor)::BIGINT AS cell_row, floor(pixel_col / factor)::BIGINT AS cell_col,
        factor * 1110e0 AS cell_m,
        floor(avg(elevation) + 0.5) AS elevation, avg(flow_accum) AS flow, avg(ndvi) AS ndvi
    FROM (SELECT *, unnest([2, 8]) AS factor FROM terrain_bands)
    JOIN wetness_index USING (pixel_row, pixel_col)
    GROUP BY ALL
), around AS (
    SELECT *, unnest(range(-10, 11)) AS dc FROM (SELECT *, unnest(range(-10, 11)) AS dr FROM cells)
), measured AS (
    SELECT p.factor, p.cell_row, p.cell_col, p.cell_m, p.elevation, p.flow, p.ndvi,
        CASE WHEN count(n.elevation) FILTER (dr = 0 AND abs(dc) <= 1) = 3
            THEN sum(n.elevation * dc) FILTER (dr = 0 AND abs(dc) = 1) / (2 * p.cell_m) END AS gx,
        CASE WHEN count(n.elevation) FILTER (dc = 0 AND abs(dr) <= 1) = 3
            THEN sum(n.elevation * dr) FILTER (dc = 0 AND abs(dr) = 1) / (2 * p.cell_m) END AS gy,
        CASE WHEN count(n.elevation) FILTER (abs(dr) <= 1 AND abs(dc) <= 1) = 9
            THEN sum(n.elevation - p.elevation) FILTER (abs(dr) <= 1 AND abs(dc) <= 1)
        END AS curvature,
        p.elevation - avg(n.elevation) AS tpi
    FROM around p
    LEFT JOIN cells n
        ON n.factor = p.factor AND n.cell_row = p.cell_row + dr AND n.cell_col = p.cell_col + dc
    WHERE dr * dr + dc * dc <= 100
    GROUP BY p.factor, p.cell_row, p.cell_col, p.cell_m, p.elevation, p.flow, p.ndvi
)
SELECT factor, cell_row, cell_col, cell_m, elevation,
    degrees(atan(sqrt(gx * gx + gy * gy))) AS slope,
    CASE WHEN gx = 0 AND gy = 0 THEN 0 ELSE (degrees(atan2(-gx, -gy)) + 360) % 360 END AS aspect,
    CASE WHEN flow > 0 AND slope IS NOT NULL
        THEN ln(flow / greatest(tan(radians(slope)), 0.001e0)) END AS twi,
    curvature, tpi, ndvi
FROM measured
