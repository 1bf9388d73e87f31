-- Each tile's box in degrees from its h and v numbers.
SELECT tile_id, CAST(10 * h - 180 AS DOUBLE) AS west, CAST(90 - 10 * v - 10 AS DOUBLE) AS south,
       CAST(10 * h - 170 AS DOUBLE) AS east, CAST(90 - 10 * v AS DOUBLE) AS north
FROM tiles
