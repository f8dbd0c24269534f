-- needs: panel
-- Macro-sector table in millions with coverage, plus a total row per pair.
WITH s AS (
    SELECT reporter, partner, macro_sector, sum(imports) AS m, sum(exports) AS x, sum(balance) AS b
    FROM panel WHERE year = 2024 GROUP BY ALL
), t AS (
    SELECT reporter, partner, sum(imports) AS m, sum(exports) AS x, sum(balance) AS b
    FROM panel WHERE year = 2024 GROUP BY ALL
)
SELECT reporter, partner, macro_sector,
    CAST(m AS DOUBLE) / 1000.0 AS imports_m, CAST(x AS DOUBLE) / 1000.0 AS exports_m, CAST(b AS DOUBLE) / 1000.0 AS balance_m,
    CAST(x AS DOUBLE) / (CAST(m AS DOUBLE) + 1.0) * 100.0 AS coverage
FROM s
UNION ALL
SELECT reporter, partner, CAST(NULL AS VARCHAR) AS macro_sector,
    CAST(m AS DOUBLE) / 1000.0, CAST(x AS DOUBLE) / 1000.0, CAST(b AS DOUBLE) / 1000.0,
    CASE WHEN m <> 0 THEN CAST(x AS DOUBLE) / CAST(m AS DOUBLE) * 100.0 END
FROM t
