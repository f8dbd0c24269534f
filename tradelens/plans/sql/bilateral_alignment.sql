-- needs: flows
-- Imports and exports side by side per pair, chapter and year (2021..2024).
SELECT reporter, partner, chapter, year,
    CAST(coalesce(sum(CASE WHEN flow = 'M' THEN value END), 0) AS DECIMAL(38, 3)) AS imports,
    CAST(coalesce(sum(CASE WHEN flow = 'X' THEN value END), 0) AS DECIMAL(38, 3)) AS exports,
    coalesce(min(min(CASE WHEN flow = 'M' THEN label END)) OVER chapters,
             min(min(CASE WHEN flow = 'X' THEN label END)) OVER chapters) AS label
FROM flows WHERE partner <> 'WLD' AND year BETWEEN 2021 AND 2024
GROUP BY reporter, partner, chapter, year
WINDOW chapters AS (PARTITION BY reporter, partner, chapter)
