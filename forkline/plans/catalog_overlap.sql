-- Every two catalogs that list a repository in common, with how many they share and list.
WITH listed AS (
    SELECT DISTINCT catalog_id, lower(owner) AS owner, lower(name) AS name
    FROM (SELECT catalog_id, coalesce(location, author) AS owner, name FROM manifest_repos
          UNION ALL SELECT catalog_id, owner, name FROM mirror_repos)
    WHERE owner <> '' AND name <> ''
),
sizes AS (SELECT catalog_id, count(*) AS repos FROM listed GROUP BY catalog_id)
SELECT a.catalog_id AS catalog_a, b.catalog_id AS catalog_b, count(*) AS shared,
       any_value(sa.repos) AS repos_a, any_value(sb.repos) AS repos_b
FROM listed a JOIN listed b ON a.owner = b.owner AND a.name = b.name AND a.catalog_id < b.catalog_id
JOIN sizes sa ON sa.catalog_id = a.catalog_id JOIN sizes sb ON sb.catalog_id = b.catalog_id
GROUP BY a.catalog_id, b.catalog_id
