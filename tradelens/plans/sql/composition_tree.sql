-- needs: panel
-- 2024 imports of chapters above 1000, per macro-sector and per sector.
WITH kept AS (SELECT * FROM panel WHERE year = 2024 AND imports > 1000)
SELECT reporter, partner, 'macro_sector' AS level, macro_sector, CAST(NULL AS VARCHAR) AS sector,
    CAST(sum(imports) AS DECIMAL(38, 3)) AS value
FROM kept GROUP BY reporter, partner, macro_sector
UNION ALL
SELECT reporter, partner, 'sector', macro_sector, sector, CAST(sum(imports) AS DECIMAL(38, 3))
FROM kept GROUP BY reporter, partner, macro_sector, sector
