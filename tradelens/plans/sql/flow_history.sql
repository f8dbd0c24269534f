-- needs: flows
-- Every release of a figure that was ever current, with its time span.
WITH releases AS (
    SELECT DISTINCT reporter, partner, flow, code, year, revision, value, received_at, record_id
    FROM feed_checked WHERE reason IS NULL AND NOT is_total
), ranked AS (
    SELECT *, (revision, received_at, record_id) AS own_rank,
        max((revision, received_at, record_id)) OVER (
            PARTITION BY reporter, partner, flow, code, year ORDER BY received_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_rank
    FROM releases
)
SELECT reporter, partner, flow, code, year, revision, value, received_at AS valid_from,
    lead(received_at) OVER (PARTITION BY reporter, partner, flow, code, year ORDER BY received_at) AS valid_to
FROM ranked WHERE own_rank = current_rank
