-- needs: flows
-- The reporter's trade with the world per chapter and year, 2021..2024.
WITH w AS (SELECT * FROM flows WHERE partner = 'WLD' AND year BETWEEN 2021 AND 2024),
keys AS (SELECT DISTINCT reporter, chapter FROM w),
yrs AS (SELECT CAST(range AS INTEGER) AS year FROM range(2021, 2025)),
cells AS (
    SELECT reporter, chapter, year, sum(CASE WHEN flow = 'X' THEN value END) AS wx, sum(CASE WHEN flow = 'M' THEN value END) AS wm
    FROM w GROUP BY ALL
)
SELECT k.reporter, k.chapter, y.year,
    CAST(coalesce(c.wx, 0) AS DECIMAL(38, 3)) AS world_exports, CAST(coalesce(c.wm, 0) AS DECIMAL(38, 3)) AS world_imports
FROM keys k CROSS JOIN yrs y
LEFT JOIN cells c ON c.reporter = k.reporter AND c.chapter = k.chapter AND c.year = y.year
