-- needs: flows
-- Bilateral totals per reporter, direction and year, as first released and as now revised.
WITH ranked AS (
    SELECT reporter, partner, flow, code, year, value, revision, received_at, record_id,
        row_number() OVER (PARTITION BY reporter, partner, flow, code, year
                           ORDER BY revision, received_at, record_id) AS first_pos,
        row_number() OVER (PARTITION BY reporter, partner, flow, code, year
                           ORDER BY revision DESC, received_at DESC, record_id DESC) AS last_pos
    FROM feed_checked
    WHERE reason IS NULL AND NOT is_total AND partner <> 'WLD'
), figures AS (
    SELECT reporter, flow, year,
        max(CASE WHEN first_pos = 1 THEN value END) AS first_value,
        max(CASE WHEN last_pos = 1 THEN value END) AS current_value,
        (min(revision) <> max(revision) OR min(received_at) <> max(received_at)
            OR min(record_id) <> max(record_id)) AS revised
    FROM ranked
    GROUP BY reporter, partner, flow, code, year
)
SELECT reporter, flow, year,
    CAST(sum(first_value) AS DECIMAL(38, 3)) AS first_release,
    CAST(sum(current_value) AS DECIMAL(38, 3)) AS current,
    CAST(sum(current_value) - sum(first_value) AS DECIMAL(38, 3)) AS change,
    count(*) AS figures,
    count(*) FILTER (WHERE revised) AS revised_figures
FROM figures
GROUP BY reporter, flow, year
