-- Exports of 2024 per country and chapter, with unreported countries rebuilt
-- from their partners, the advantages in them, and what follows from those.
export_sides AS (
    SELECT reporter AS country, chapter, value FROM flows WHERE flow = 'X' AND partner <> 'WLD' AND year = 2024
    UNION ALL
    SELECT partner, chapter, value FROM flows
    WHERE flow = 'M' AND partner <> 'WLD' AND year = 2024 AND NOT coalesce(is_mirror, false)
        AND partner NOT IN (SELECT reporter FROM flows WHERE year = 2024)
),
country_exports AS (
    SELECT country, chapter, CAST(sum(value) AS DECIMAL(19, 3)) AS exports,
        CAST(sum(sum(value)) OVER (PARTITION BY chapter) AS DECIMAL(19, 3)) AS world_exports,
        CAST(sum(sum(value)) OVER (PARTITION BY country) AS DECIMAL(19, 3)) AS country_total,
        CAST(sum(sum(value)) OVER () AS DECIMAL(19, 3)) AS all_exports
    FROM export_sides GROUP BY country, chapter
),
links AS (
    SELECT country, chapter, count(*) OVER (PARTITION BY country) AS country_links, count(*) OVER (PARTITION BY chapter) AS chapter_links
    FROM country_exports WHERE exports * all_exports > world_exports * country_total
),
proximities AS (
    SELECT a.chapter AS chapter_a, b.chapter AS chapter_b, a.chapter_links AS countries_a, b.chapter_links AS countries_b,
        count(*) AS countries_both, count(*) / greatest(a.chapter_links, b.chapter_links) AS proximity
    FROM links a JOIN links b ON a.country = b.country AND a.chapter <> b.chapter
    GROUP BY a.chapter, b.chapter, a.chapter_links, b.chapter_links
),
score_0 AS (SELECT country, chapter, CAST(country_links AS DOUBLE) AS score FROM links),
score_1 AS (SELECT country, chapter, avg(c) OVER (PARTITION BY country) AS score FROM (
    SELECT *, avg(score - m) OVER (PARTITION BY chapter) AS c FROM (SELECT *, avg(score) OVER () AS m FROM score_0))),
score_2 AS (SELECT country, chapter, avg(c) OVER (PARTITION BY country) AS score FROM (
    SELECT *, avg(score - m) OVER (PARTITION BY chapter) AS c FROM (SELECT *, avg(score) OVER () AS m FROM score_1))),
score_3 AS (SELECT country, chapter, avg(c) OVER (PARTITION BY country) AS score FROM (
    SELECT *, avg(score - m) OVER (PARTITION BY chapter) AS c FROM (SELECT *, avg(score) OVER () AS m FROM score_2))),
score_4 AS (SELECT country, chapter, avg(c) OVER (PARTITION BY country) AS score FROM (
    SELECT *, avg(score - m) OVER (PARTITION BY chapter) AS c FROM (SELECT *, avg(score) OVER () AS m FROM score_3))),
score_5 AS (SELECT country, chapter, avg(c) OVER (PARTITION BY country) AS score FROM (
    SELECT *, avg(score - m) OVER (PARTITION BY chapter) AS c FROM (SELECT *, avg(score) OVER () AS m FROM score_4))),
item_scores AS (
    SELECT 'country' AS kind, country AS item, count(*) AS links, min(score) AS score FROM score_5 GROUP BY country
    UNION ALL
    SELECT 'chapter', chapter, count(*), avg(score) FROM score_5 GROUP BY chapter
),
complexities AS (
    SELECT kind, item, links, CASE WHEN stddev_pop(score) OVER k > 1e-12
        THEN (score - avg(score) OVER k) / stddev_pop(score) OVER k ELSE 0.0 END AS complexity
    FROM item_scores WINDOW k AS (PARTITION BY kind)
)
