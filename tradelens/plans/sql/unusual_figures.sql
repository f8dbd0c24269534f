-- needs: flows
-- Changes on the year before that lie three quartile ranges outside the quartiles of their chapter.
WITH cells AS (
    SELECT reporter, partner, flow, chapter, year, CAST(sum(value) AS DECIMAL(38, 3)) AS value FROM flows GROUP BY ALL
),
changes AS (
    SELECT c.*, p.value AS previous_value, CAST(c.value AS DOUBLE) / CAST(p.value AS DOUBLE) AS change
    FROM cells c JOIN cells p ON (p.reporter, p.partner, p.flow, p.chapter, p.year) = (c.reporter, c.partner, c.flow, c.chapter, c.year - 1)
    WHERE p.value > 0 AND c.value > 0
),
peers AS (
    SELECT flow, chapter, year, count(*) AS peers, quantile_cont(ln(change), 0.25) AS q1,
        quantile_cont(ln(change), 0.5) AS q2, quantile_cont(ln(change), 0.75) AS q3
    FROM changes GROUP BY ALL
)
SELECT reporter, partner, flow, chapter, year, previous_value, value, change, exp(q2) AS typical_change, peers
FROM changes JOIN peers USING (flow, chapter, year)
WHERE ln(change) < q1 - 3 * (q3 - q1) - 1e-9 OR ln(change) > q3 + 3 * (q3 - q1) + 1e-9
