SELECT scene_id, acquired_at, cloud_cover
FROM scenes
WHERE acquired_at >= '2015-01-01' AND acquired_at < '2023-12-31' AND cloud_cover < 20
