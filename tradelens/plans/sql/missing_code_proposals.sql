-- needs: flows
-- The nearest product, by edits of its label, of every labelled row that was rejected for its code.
WITH labelled AS (
    SELECT code, nullif(trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')), '') AS label, count(*) AS n FROM flows GROUP BY ALL
), names AS (
    SELECT code, label FROM labelled WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY label LIKE '%...', n DESC, label DESC) = 1
), rejected AS (
    SELECT DISTINCT record_id, nullif(trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')), '') AS label
    FROM feed_checked WHERE reason = 'bad_code'
), asked AS (
    SELECT DISTINCT label, label LIKE '%...' AS cut, lower(regexp_replace(label, '\.\.\.$', '')) AS text FROM rejected WHERE label IS NOT NULL
), compared AS (
    SELECT a.label, n.code, levenshtein(a.text, CASE WHEN cut THEN substr(lower(n.label), 1, length(a.text)) ELSE lower(n.label) END) AS distance
    FROM asked a, names n WHERE n.label NOT LIKE '%...'
), near AS (
    SELECT label, distance, count(*) AS candidates, min(code) AS code FROM compared WHERE distance <= 2 GROUP BY ALL
), nearest AS (
    SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY label ORDER BY distance) = 1
)
SELECT record_id, r.label, CASE WHEN candidates = 1 THEN code END AS code, CAST(distance AS INTEGER) AS distance, coalesce(candidates, 0) AS candidates
FROM rejected r LEFT JOIN nearest n ON n.label = r.label WHERE r.label IS NOT NULL
