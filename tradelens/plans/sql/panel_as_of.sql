-- needs: flows
-- The panel of 2021 to 2024 from the feed rows received by the start of each date.
WITH dates AS (SELECT make_date(y, 1, 1) AS as_of FROM (VALUES (2023), (2024), (2025), (2026)) v(y)),
known AS (
    SELECT as_of, f.* FROM dates JOIN feed_checked f ON f.received_at <= as_of
    WHERE reason IS NULL AND NOT is_total
    QUALIFY row_number() OVER (PARTITION BY as_of, reporter, partner, flow, code, year
        ORDER BY revision DESC, received_at DESC, record_id DESC) = 1
),
cells AS (
    SELECT as_of, reporter, partner, chapter, year, sum(CASE WHEN flow = 'M' THEN value ELSE 0 END) AS m,
        sum(CASE WHEN flow = 'X' THEN value ELSE 0 END) AS x
    FROM known WHERE year BETWEEN 2021 AND 2024 GROUP BY ALL
),
keys AS (SELECT DISTINCT as_of, reporter, partner, chapter FROM cells WHERE partner <> 'WLD')
SELECT k.as_of, k.reporter, k.partner, k.chapter, CAST(y.range AS INTEGER) AS year, s.macro_sector, s.sector,
    CAST(coalesce(c.m, 0) AS DECIMAL(38, 3)) AS imports, CAST(coalesce(c.x, 0) AS DECIMAL(38, 3)) AS exports,
    CAST(coalesce(c.x, 0) - coalesce(c.m, 0) AS DECIMAL(38, 3)) AS balance,
    CAST(coalesce(r.x, 0) AS DECIMAL(38, 3)) AS reporter_world_exports,
    CAST(coalesce(r.m, 0) AS DECIMAL(38, 3)) AS reporter_world_imports,
    CAST(coalesce(p.x, 0) AS DECIMAL(38, 3)) AS partner_world_exports
FROM keys k CROSS JOIN range(2021, 2025) y JOIN chapter_classes s USING (chapter)
LEFT JOIN cells c ON (c.as_of, c.reporter, c.partner, c.chapter, c.year) = (k.as_of, k.reporter, k.partner, k.chapter, y.range)
LEFT JOIN cells r ON (r.as_of, r.reporter, r.partner, r.chapter, r.year) = (k.as_of, k.reporter, 'WLD', k.chapter, y.range)
LEFT JOIN cells p ON (p.as_of, p.reporter, p.partner, p.chapter, p.year) = (k.as_of, k.partner, 'WLD', k.chapter, y.range)
