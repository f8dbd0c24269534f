-- needs: flows
-- Every bilateral pair with names, regions and a report title.
WITH p AS (SELECT DISTINCT reporter, partner FROM flows WHERE partner <> 'WLD')
SELECT p.reporter, p.partner, r.country_name AS reporter_name, q.country_name AS partner_name,
    r.region AS reporter_region, q.region AS partner_region,
    'Bilateral trade between ' || r.country_name || ' and ' || q.country_name AS title
FROM p LEFT JOIN countries r ON r.country_code = p.reporter LEFT JOIN countries q ON q.country_code = p.partner
