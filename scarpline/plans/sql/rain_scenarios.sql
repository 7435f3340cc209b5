SELECT *
FROM (
    VALUES
        ('monsoon', 150e0, 400e0),
        ('storm_2013', 81.56e0, 80.32e0),
        ('storm_2025', 109.69e0, 173.19e0)
) AS scenarios (scenario, rainfall, rainfall_3d_cum)
