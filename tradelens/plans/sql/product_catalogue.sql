-- needs: flows
-- Every product code with the label most of its figures carry; uncut labels first.
WITH labelled AS (
    SELECT code, nullif(trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')), '') AS label FROM flows
), counted AS (
    SELECT code, label, count(*) AS n FROM labelled WHERE label IS NOT NULL GROUP BY ALL
), best AS (
    SELECT code, label FROM counted
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY label LIKE '%...', n DESC, label DESC) = 1
), codes AS (
    SELECT code, count(*) AS figures FROM flows GROUP BY code
    UNION ALL
    SELECT DISTINCT chapter, 0 FROM flows WHERE chapter NOT IN (SELECT code FROM flows)
)
SELECT c.code, substr(c.code, 1, 2) AS chapter, b.label, k.sector, k.macro_sector, c.figures
FROM codes c LEFT JOIN best b ON b.code = c.code JOIN chapter_classes k ON k.chapter = substr(c.code, 1, 2)
