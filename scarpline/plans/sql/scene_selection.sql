-- needs: clear_scenes
SELECT scene_id, acquired_at, cloud_cover,
    count(pixel_row) AS pixels,
    count(sr_b4) FILTER (sr_b5 IS NOT NULL) AS complete_pixels
FROM clear_scenes LEFT JOIN (SELECT DISTINCT * FROM scene_pixels) USING (scene_id)
GROUP BY ALL
