-- needs: panel
-- Macro-sectors present in each pair's panel.
SELECT DISTINCT reporter, partner, macro_sector FROM panel
