-- needs: flows
-- Declared imports against the partner's declared exports, per importer, exporter, chapter and year.
WITH keyed AS (
    SELECT CASE WHEN flow = 'M' THEN reporter ELSE partner END AS importer,
           CASE WHEN flow = 'M' THEN partner ELSE reporter END AS exporter,
           chapter, year, flow, value
    FROM flows
    WHERE partner <> 'WLD' AND NOT coalesce(is_mirror, false)
), g AS (
    SELECT importer, exporter, chapter, year,
        CAST(coalesce(sum(CASE WHEN flow = 'M' THEN value END), 0) AS DECIMAL(38, 3)) AS declared_imports,
        CAST(coalesce(sum(CASE WHEN flow = 'X' THEN value END), 0) AS DECIMAL(38, 3)) AS mirror_exports,
        count(*) FILTER (WHERE flow = 'M') > 0 AS import_reported,
        count(*) FILTER (WHERE flow = 'X') > 0 AS export_reported
    FROM keyed
    GROUP BY importer, exporter, chapter, year
)
SELECT importer, exporter, chapter, year, declared_imports, mirror_exports,
    CASE WHEN import_reported AND export_reported
         THEN CAST(declared_imports - mirror_exports AS DECIMAL(38, 3)) END AS gap,
    CASE WHEN NOT (import_reported AND export_reported) THEN NULL
         WHEN CAST(declared_imports + mirror_exports AS DOUBLE) > 0
         THEN abs(CAST(declared_imports - mirror_exports AS DOUBLE))
              / CAST(declared_imports + mirror_exports AS DOUBLE) * 100.0
         ELSE 0.0 END AS gap_share,
    import_reported, export_reported
FROM g
