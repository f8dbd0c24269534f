-- needs: panel
-- All high-tech panel rows.
SELECT reporter, partner, chapter, year, sector, imports, exports, balance
FROM panel WHERE macro_sector = 'High-Tech & Machinery'
