-- needs: flows
-- Reported TOTAL figures against the sum of current product figures.
WITH totals AS (
    SELECT reporter, partner, flow, year, CAST(value AS DECIMAL(38, 3)) AS reported_total
    FROM feed_checked WHERE is_total AND flow IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reporter, partner, flow, year
                               ORDER BY revision DESC, received_at DESC, record_id DESC) = 1
), sums AS (
    SELECT reporter, partner, flow, year, sum(value) AS s FROM flows GROUP BY ALL
)
SELECT t.reporter, t.partner, t.flow, t.year, t.reported_total,
    CAST(coalesce(s.s, 0) AS DECIMAL(38, 3)) AS product_sum,
    CAST(t.reported_total - coalesce(s.s, 0) AS DECIMAL(38, 3)) AS difference
FROM totals t LEFT JOIN sums s ON s.reporter = t.reporter AND s.partner = t.partner AND s.flow = t.flow AND s.year = t.year
