-- needs: none
-- Each distinct value text with its amount.
SELECT value_text,
    coalesce(
        CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(value_text) AS DECIMAL(20, 3)) END,
        CAST(0 AS DECIMAL(20, 3))) AS value
FROM (SELECT DISTINCT value_text FROM flow_records)
