-- needs: flows
-- Bilateral trade per chapter; years a country has not reported come from its partners' declarations.
WITH reported AS (SELECT DISTINCT reporter, year FROM flows)
SELECT reporter, partner, flow, chapter, year, CAST(sum(value) AS DECIMAL(38, 3)) AS value, 'reported' AS source
FROM flows WHERE partner <> 'WLD' GROUP BY ALL
UNION ALL
SELECT partner AS reporter, f.reporter AS partner, CASE flow WHEN 'M' THEN 'X' ELSE 'M' END AS flow,
    chapter, f.year, CAST(sum(value) AS DECIMAL(38, 3)) AS value, 'mirror' AS source
FROM flows f ANTI JOIN reported r ON r.reporter = f.partner AND r.year = f.year
WHERE partner <> 'WLD' AND NOT coalesce(is_mirror, false)
GROUP BY ALL
