-- needs: slope_aspect
SELECT pixel_row, pixel_col, flow_accum,
    CASE WHEN flow_accum > 0 AND slope IS NOT NULL
        THEN ln(flow_accum / greatest(tan(radians(slope)), 0.001e0)) END AS twi
FROM slope_aspect
LEFT JOIN flow_cells ON flow_row = floor(pixel_row / 5) AND flow_col = floor(pixel_col / 5)
