-- needs: panel
-- The ten chapters with the largest 2024 exports and their share of all exports.
WITH r AS (
    SELECT *, sum(exports) OVER (PARTITION BY reporter, partner) AS total,
        CAST(row_number() OVER (PARTITION BY reporter, partner ORDER BY exports DESC, chapter ASC) AS INTEGER) AS rank
    FROM panel WHERE year = 2024
)
SELECT reporter, partner, rank, chapter, exports AS value,
    CASE WHEN total > 0 THEN CAST(exports AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 ELSE 0.0 END AS share
FROM r WHERE rank <= 10
