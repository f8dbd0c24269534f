-- needs: exports
-- Chapters in which a country has no advantage but another one has.
WITH countries_with AS (SELECT DISTINCT country FROM links), chapters_with AS (SELECT DISTINCT chapter FROM links),
options AS (
    SELECT country, chapter FROM countries_with CROSS JOIN chapters_with
    EXCEPT SELECT country, chapter FROM links
)
SELECT o.country, o.chapter, c.macro_sector,
    coalesce((SELECT sum(p.proximity) FROM proximities p JOIN links l ON l.chapter = p.chapter_b
              WHERE p.chapter_a = o.chapter AND l.country = o.country)
        / (SELECT sum(p.proximity) FROM proximities p WHERE p.chapter_a = o.chapter), 0.0) AS density,
    x.complexity,
    CAST(coalesce((SELECT e.exports FROM country_exports e WHERE e.country = o.country AND e.chapter = o.chapter), 0)
        AS DECIMAL(38, 3)) AS exports,
    CAST((SELECT max(e.world_exports) FROM country_exports e WHERE e.chapter = o.chapter) AS DECIMAL(38, 3)) AS world_exports
FROM options o JOIN chapter_classes c USING (chapter) JOIN complexities x ON x.kind = 'chapter' AND x.item = o.chapter
