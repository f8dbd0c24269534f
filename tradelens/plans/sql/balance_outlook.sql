-- needs: panel
-- Imports and exports of 2024 carried on to 2030 at the growth of 2021 to 2024, and the years until they are equal.
WITH e AS (
    SELECT reporter, partner,
        sum(CASE WHEN year = 2021 THEN imports ELSE 0 END) AS m0, sum(CASE WHEN year = 2024 THEN imports ELSE 0 END) AS m1,
        sum(CASE WHEN year = 2021 THEN exports ELSE 0 END) AS x0, sum(CASE WHEN year = 2024 THEN exports ELSE 0 END) AS x1
    FROM panel GROUP BY ALL
),
rates AS (
    SELECT *,
        CASE WHEN m0 > 0 AND m1 > 0 THEN pow(CAST(m1 AS DOUBLE) / CAST(m0 AS DOUBLE), 1.0 / 3.0) ELSE 1.0 END AS m,
        CASE WHEN x0 > 0 AND x1 > 0 THEN pow(CAST(x1 AS DOUBLE) / CAST(x0 AS DOUBLE), 1.0 / 3.0) ELSE 1.0 END AS x
    FROM e
),
gaps AS (
    SELECT *, CASE WHEN m1 > 0 AND x1 > 0 AND abs(x - m) > 1e-11 THEN ln(CAST(m1 AS DOUBLE) / CAST(x1 AS DOUBLE)) / ln(x / m) END AS years
    FROM rates
)
SELECT reporter, partner, CAST(m1 AS DECIMAL(38, 3)) AS imports, CAST(x1 AS DECIMAL(38, 3)) AS exports,
    (m - 1) * 100 AS import_cagr, (x - 1) * 100 AS export_cagr,
    m1 * pow(m, 6) AS projected_imports, x1 * pow(x, 6) AS projected_exports,
    CASE WHEN m1 = x1 THEN 0.0 WHEN years >= 0 THEN years END AS years_to_balance
FROM gaps
