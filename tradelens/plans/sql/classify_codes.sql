-- needs: classes
-- Each distinct submitted code with its normal form, chapter and classes.
WITH c AS (
    SELECT hs_code, regexp_replace(hs_code, '[''\s]', '', 'g') AS s
    FROM (SELECT DISTINCT hs_code FROM flow_records WHERE hs_code IS NOT NULL)
), n AS (
    SELECT hs_code,
        CASE WHEN regexp_full_match(s, '[0-9]') THEN '0' || s
             WHEN regexp_full_match(s, '[0-9]{4}00') THEN substr(s, 1, 4) ELSE s END AS code
    FROM c
), ch AS (
    SELECT *, CASE WHEN regexp_full_match(code, '[0-9]+') THEN substr(lpad(code, 2, '0'), 1, 2) END AS chapter FROM n
)
SELECT hs_code, code, chapter, sector, macro_sector FROM ch LEFT JOIN chapter_classes USING (chapter)
