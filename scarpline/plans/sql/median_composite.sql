-- needs: clear_scenes
SELECT pixel_row, pixel_col, count(*) AS observations,
    median(sr_b4::DOUBLE) AS median_b4, median(sr_b5::DOUBLE) AS median_b5
FROM clear_scenes JOIN (SELECT DISTINCT * FROM scene_pixels) USING (scene_id)
GROUP BY ALL
