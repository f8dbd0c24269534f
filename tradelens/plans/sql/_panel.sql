-- The panel for 2021..2024: every (reporter, partner, chapter) with a
-- bilateral figure in the range, in every year, with world series.
panel_bilateral AS (
    SELECT * FROM flows WHERE partner <> 'WLD' AND year BETWEEN 2021 AND 2024
),
panel_keys AS (
    SELECT DISTINCT reporter, partner, chapter, macro_sector, sector
    FROM panel_bilateral JOIN chapter_classes USING (chapter)
),
panel_years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2021, 2025)),
panel_cells AS (
    SELECT reporter, partner, chapter, year,
        sum(CASE WHEN flow = 'M' THEN value END) AS m,
        sum(CASE WHEN flow = 'X' THEN value END) AS x
    FROM panel_bilateral GROUP BY ALL
),
panel_world AS (
    SELECT reporter, chapter, year,
        sum(CASE WHEN flow = 'X' THEN value END) AS wx,
        sum(CASE WHEN flow = 'M' THEN value END) AS wm
    FROM flows WHERE partner = 'WLD' AND year BETWEEN 2021 AND 2024 GROUP BY ALL
),
panel AS (
    SELECT k.reporter, k.partner, k.chapter, y.year,
        k.macro_sector, k.sector,
        CAST(coalesce(c.m, 0) AS DECIMAL(38, 3)) AS imports,
        CAST(coalesce(c.x, 0) AS DECIMAL(38, 3)) AS exports,
        CAST(coalesce(c.x, 0) - coalesce(c.m, 0) AS DECIMAL(38, 3)) AS balance,
        CAST(coalesce(rw.wx, 0) AS DECIMAL(38, 3)) AS reporter_world_exports,
        CAST(coalesce(rw.wm, 0) AS DECIMAL(38, 3)) AS reporter_world_imports,
        CAST(coalesce(pw.wx, 0) AS DECIMAL(38, 3)) AS partner_world_exports
    FROM panel_keys k
    CROSS JOIN panel_years y
    LEFT JOIN panel_cells c
        ON c.reporter = k.reporter AND c.partner = k.partner AND c.chapter = k.chapter AND c.year = y.year
    LEFT JOIN panel_world rw ON rw.reporter = k.reporter AND rw.chapter = k.chapter AND rw.year = y.year
    LEFT JOIN panel_world pw ON pw.reporter = k.partner AND pw.chapter = k.chapter AND pw.year = y.year
)
