-- Current figures of the feed: normalised rows, rejects marked, one row per
-- figure with the highest revision (then latest arrival, then highest id).
feed_stripped AS (
    SELECT *, regexp_replace(hs_code, '[''\s]', '', 'g') AS stripped
    FROM flow_records
),
feed_norm AS (
    SELECT
        record_id,
        upper(trim(reporter)) AS reporter,
        upper(trim(partner)) AS partner,
        CASE WHEN upper(trim(flow)) IN ('M', 'IMPORT', 'IMPORTS') THEN 'M'
             WHEN upper(trim(flow)) IN ('X', 'EXPORT', 'EXPORTS') THEN 'X' END AS flow,
        CASE WHEN regexp_full_match(stripped, '[0-9]') THEN '0' || stripped
             WHEN regexp_full_match(stripped, '[0-9]{4}00') THEN substr(stripped, 1, 4)
             ELSE stripped END AS code,
        coalesce(upper(stripped) = 'TOTAL', false) AS is_total,
        year,
        coalesce(
            CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(value_text) AS DECIMAL(20, 3)) END,
            CAST(0 AS DECIMAL(20, 3))) AS value,
        trim(hs_label) AS label,
        revision,
        received_at,
        is_mirror,
        hs_code AS raw_hs_code,
        flow AS raw_flow,
        value_text
    FROM feed_stripped
),
feed_checked AS (
    SELECT *,
        CASE WHEN is_total THEN NULL
             WHEN flow IS NULL THEN 'bad_flow'
             WHEN NOT coalesce(regexp_full_match(code, '[0-9]{2}|[0-9]{4}'), false) THEN 'bad_code' END AS reason,
        CASE WHEN regexp_full_match(code, '[0-9]+') THEN substr(lpad(code, 2, '0'), 1, 2) END AS chapter
    FROM feed_norm
),
flows AS (
    SELECT reporter, partner, flow, code, year, chapter, value, label, revision, received_at, record_id, is_mirror
    FROM feed_checked
    WHERE reason IS NULL AND NOT is_total
    QUALIFY row_number() OVER (
        PARTITION BY reporter, partner, flow, code, year
        ORDER BY revision DESC, received_at DESC, record_id DESC) = 1
)
