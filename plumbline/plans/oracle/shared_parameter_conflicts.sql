SELECT 'guid' AS kind, guid AS item, count(*) AS entries, count(DISTINCT name) AS variants
FROM reg WHERE guid IS NOT NULL GROUP BY guid HAVING count(*) > 1
UNION ALL
SELECT 'name', name, count(*), count(DISTINCT guid) FROM reg WHERE name IS NOT NULL GROUP BY name
HAVING count(DISTINCT guid) > 1
