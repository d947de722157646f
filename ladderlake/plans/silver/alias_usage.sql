-- builds on: raw_reports
WITH used AS (SELECT trim(country, ' ') AS name, year, count(*) AS n FROM raw_reports GROUP BY ALL)
SELECT alias_name, canonical_name, coalesce(sum(own.n), 0)::BIGINT AS n_rows,
       min(own.year) AS first_year, max(own.year) AS last_year,
       count(other.year) FILTER (alias_name <> canonical_name) AS n_shared_years
FROM country_aliases
LEFT JOIN used AS own ON own.name = alias_name
LEFT JOIN used AS other ON other.name = canonical_name AND other.year = own.year
GROUP BY alias_name, canonical_name
