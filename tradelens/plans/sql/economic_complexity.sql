-- needs: exports
-- Complexity of countries and chapters after five rounds of mutual means.
SELECT * FROM complexities
