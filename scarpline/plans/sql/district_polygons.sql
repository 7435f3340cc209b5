WITH parsed AS (
    SELECT district_id, TRY_CAST(properties AS JSON) AS facts, TRY_CAST(geometry AS JSON) AS shape
    FROM districts
)
SELECT district_id,
    coalesce(facts ->> 'ADM2_NAME', facts ->> 'DISTRICT', facts ->> 'district', 'Unknown') AS name,
    CASE shape ->> 'type'
        WHEN 'Polygon' THEN [TRY_CAST(json_extract(shape, 'coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(shape, 'coordinates') AS DOUBLE[][][][])
    END AS parts
FROM parsed
WHERE (facts ->> 'ADM1_NAME') = 'High Tessary'
