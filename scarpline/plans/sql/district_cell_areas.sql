-- needs: district_polygons
WITH rings AS (
    SELECT district_id, name, place, unnest(rings) AS ring, generate_subscripts(rings, 1) AS depth
    FROM (
        SELECT *, unnest(parts) AS rings, generate_subscripts(parts, 1) AS place
        FROM district_polygons)
), edges AS (
    SELECT district_id, name, per_degree,
        a[1] * per_degree AS x1, a[2] * per_degree AS y1,
        b[1] * per_degree AS x2, b[2] * per_degree AS y2,
        if(depth = 1, 1, -1) * sign(sum(a[1] * b[2] - b[1] * a[2])
            OVER (PARTITION BY district_id, per_degree, place, depth)) AS way
    FROM (
        SELECT district_id, name, place, depth, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM rings
    ), (VALUES (50), (100)) AS grids(per_degree)
), cuts AS (
    SELECT district_id, name, per_degree, cell_row,
        least(greatest(y1, cell_row), cell_row + 1) AS from_y,
        least(greatest(y2, cell_row), cell_row + 1) AS to_y,
        x1 + (from_y - y1) * (x2 - x1) / (y2 - y1) AS from_x,
        x1 + (to_y - y1) * (x2 - x1) / (y2 - y1) AS to_x,
        way * (to_y - from_y) AS rise, least(from_x, to_x) AS west, greatest(from_x, to_x) AS east
    FROM (
        SELECT *, unnest(range(floor(least(y1, y2))::BIGINT, ceil(greatest(y1, y2))::BIGINT))
            AS cell_row
        FROM edges WHERE y1 != y2)
), cells AS (
    SELECT district_id, per_degree, cell_row,
        unnest(range(floor(min(west))::BIGINT, ceil(max(east))::BIGINT)) AS cell_col
    FROM cuts GROUP BY district_id, per_degree, cell_row
), widths AS (
    -- The mean width of the part of the cell that lies west of the edge.
    SELECT *, greatest(west, cell_col) AS low, least(east, cell_col + 1) AS high,
        CASE
            WHEN east <= cell_col THEN 0
            WHEN west >= cell_col + 1 THEN 1
            WHEN west = east THEN west - cell_col
            ELSE ((high - low) * ((low + high) / 2 - cell_col) + (east - high)) / (east - west)
        END AS width
    FROM cells JOIN cuts USING (district_id, per_degree, cell_row)
)
SELECT district_id, name, per_degree, cell_row, cell_col,
    least(sum(rise * width), 1) * pow(111 / per_degree, 2) AS area
FROM widths
GROUP BY district_id, name, per_degree, cell_row, cell_col
HAVING sum(rise * width) > 1e-9
