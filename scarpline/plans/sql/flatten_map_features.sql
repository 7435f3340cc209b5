SELECT feature_id, properties.layer AS layer,
    geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
    floor(latitude * 50)::BIGINT AS map_row, floor(longitude * 50)::BIGINT AS map_col,
    properties.score AS score
FROM outlook_cells
