-- One edit: both names are equal without their character at the same place, or one is the other without a character.
-- builds on: exact_panel
WITH names AS (
    SELECT country, list(year) AS years FROM exact_panel GROUP BY country
), shortened AS (
    SELECT country, years, place, left(country, place - 1) || substr(country, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(country))) AS place FROM names)
), pairs AS (
    SELECT a.country AS one, a.years AS one_years, b.country AS other, b.years AS other_years
    FROM shortened AS a JOIN shortened AS b ON a.rest = b.rest AND a.place = b.place AND a.country < b.country
    UNION
    SELECT a.country, a.years, b.country, b.years FROM shortened AS a JOIN names AS b ON a.rest = b.country
)
SELECT least(one, other) AS country_a, greatest(one, other) AS country_b,
       len(if(one < other, one_years, other_years)) AS n_years_a,
       len(if(one < other, other_years, one_years)) AS n_years_b
FROM pairs
WHERE NOT list_has_any(one_years, other_years)
