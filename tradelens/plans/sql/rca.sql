-- needs: panel
-- Revealed comparative advantage per pair and chapter in 2024.
WITH rca_rows AS (
    SELECT reporter, partner, chapter, macro_sector, exports, balance, reporter_world_exports AS xw,
        sum(exports) OVER (PARTITION BY reporter, partner) AS sx,
        sum(reporter_world_exports) OVER (PARTITION BY reporter, partner) AS sxw
    FROM panel WHERE year = 2024
), rca AS (
    SELECT reporter, partner, chapter, macro_sector, exports,
        CASE WHEN sx > 0 AND xw > 0 AND sxw > 0
             THEN (CAST(exports AS DOUBLE) / CAST(sx AS DOUBLE)) / (CAST(xw AS DOUBLE) / CAST(sxw AS DOUBLE))
             ELSE 0.0 END AS rca,
        balance
    FROM rca_rows
)
SELECT * FROM rca
