-- needs: panel
-- Chapters whose 2024 imports exceed 1000.
SELECT reporter, partner, chapter, macro_sector, sector, imports, exports, balance
FROM panel WHERE year = 2024 AND imports > 1000
