-- needs: panel
-- Macro-sectors with positive 2024 imports and their share of the kept total.
WITH s AS (
    SELECT reporter, partner, macro_sector, CAST(sum(imports) AS DECIMAL(38, 3)) AS value
    FROM panel WHERE year = 2024 GROUP BY ALL HAVING sum(imports) > 0
)
SELECT *, CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY reporter, partner) AS DOUBLE) * 100.0 AS pct FROM s
