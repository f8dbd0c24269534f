-- needs: panel
-- The ten largest imports and balances of 2024 as report text, with the chapters' names cut to fit.
WITH labelled AS (
    SELECT code, nullif(trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')), '') AS label, count(*) AS n FROM flows GROUP BY ALL
), names AS (
    SELECT code, label FROM labelled WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY label LIKE '%...', n DESC, label DESC) = 1
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY reporter, partner ORDER BY imports DESC, chapter) AS INTEGER) AS import_rank,
        CAST(row_number() OVER (PARTITION BY reporter, partner ORDER BY balance DESC, chapter) AS INTEGER) AS surplus_rank,
        format('{:,}', CAST(round_even(imports, 0) AS BIGINT)) AS m, format('{:,}', CAST(round_even(exports, 0) AS BIGINT)) AS x,
        format('{:,}', CAST(round_even(abs(balance), 0) AS BIGINT)) AS b
    FROM panel WHERE year = 2024
), lines AS (
    SELECT reporter, partner, 'imports' AS list, import_rank AS rank, chapter,
        'Import: $' || m || 'K | Export: $' || x || 'K | Gap: $' || b || 'K' AS details
    FROM ranked WHERE import_rank <= 10
    UNION ALL
    SELECT reporter, partner, 'surplus', surplus_rank, chapter,
        'Export: $' || x || 'K | Import: $' || m || 'K | Surplus: $' || CASE WHEN balance < 0 THEN '-' ELSE '' END || b || 'K'
    FROM ranked WHERE surplus_rank <= 10
)
SELECT reporter, partner, list, rank, chapter, 'HS ' || chapter || ' | ' || coalesce(substr(label, 1, 50), 'N/A') AS title,
    substr(label, 1, 40) AS chart_label, details
FROM lines LEFT JOIN names ON code = chapter
