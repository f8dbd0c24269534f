-- needs: panel
-- Smoothed export coverage per chapter in 2024.
SELECT reporter, partner, chapter, imports, exports,
    CAST(exports AS DOUBLE) / (CAST(imports AS DOUBLE) + 1.0) * 100.0 AS coverage
FROM panel WHERE year = 2024
