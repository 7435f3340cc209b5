-- needs: flatten_map_features
WITH placed AS (
    SELECT * FROM flatten_map_features
    WHERE layer IS NOT NULL AND map_row IS NOT NULL AND map_col IS NOT NULL
), grid_rows AS (
    SELECT DISTINCT layer, map_row,
        dense_rank() OVER (PARTITION BY layer ORDER BY map_row) - 1 AS row_index
    FROM placed
), grid_cols AS (
    SELECT DISTINCT layer, map_col,
        dense_rank() OVER (PARTITION BY layer ORDER BY map_col) - 1 AS col_index
    FROM placed
)
SELECT layer, map_row, map_col, row_index, col_index,
    count(score) AS samples, avg(score) AS mean_score
FROM grid_rows JOIN grid_cols USING (layer) LEFT JOIN placed USING (layer, map_row, map_col)
GROUP BY ALL
