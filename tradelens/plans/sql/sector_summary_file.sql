-- needs: panel
-- The sector growth summary under the published file's column names.
WITH s AS (
    SELECT reporter, partner, macro_sector,
        sum(CASE WHEN year = 2021 THEN imports ELSE 0 END) AS m0,
        sum(CASE WHEN year = 2024 THEN imports ELSE 0 END) AS m1,
        sum(CASE WHEN year = 2021 THEN exports ELSE 0 END) AS x0,
        sum(CASE WHEN year = 2024 THEN exports ELSE 0 END) AS x1
    FROM panel GROUP BY ALL
)
SELECT reporter, partner, macro_sector AS "Sector",
    CASE WHEN m0 > 0 AND m1 > 0 THEN (pow(CAST(m1 AS DOUBLE) / CAST(m0 AS DOUBLE), 1.0 / 3.0) - 1.0) * 100.0 ELSE 0.0 END AS "Import_CAGR",
    CASE WHEN x0 > 0 AND x1 > 0 THEN (pow(CAST(x1 AS DOUBLE) / CAST(x0 AS DOUBLE), 1.0 / 3.0) - 1.0) * 100.0 ELSE 0.0 END AS "Export_CAGR",
    CAST(m1 AS DECIMAL(38, 3)) AS "Import_2024",
    CAST(x1 AS DECIMAL(38, 3)) AS "Export_2024",
    CAST(x1 - m1 AS DECIMAL(38, 3)) AS "Balance_2024"
FROM s
