-- needs: panel
-- The analysis panel of every pair.
SELECT * FROM panel
