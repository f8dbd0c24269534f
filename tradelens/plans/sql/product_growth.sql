-- needs: panel
-- Smoothed growth of imports and exports per chapter, 2021 to 2024.
WITH e AS (
    SELECT reporter, partner, chapter,
        sum(CASE WHEN year = 2021 THEN imports ELSE 0 END) AS m0, sum(CASE WHEN year = 2024 THEN imports ELSE 0 END) AS m1,
        sum(CASE WHEN year = 2021 THEN exports ELSE 0 END) AS x0, sum(CASE WHEN year = 2024 THEN exports ELSE 0 END) AS x1
    FROM panel GROUP BY ALL
)
SELECT reporter, partner, chapter,
    CAST(m1 - m0 AS DOUBLE) / (CAST(m0 AS DOUBLE) + 1.0) * 100.0 AS import_growth,
    CAST(x1 - x0 AS DOUBLE) / (CAST(x0 AS DOUBLE) + 1.0) * 100.0 AS export_growth
FROM e
