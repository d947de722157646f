-- builds on: exact_panel
SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INTEGER AS position, country, count(*) AS n_years
FROM exact_panel
WHERE place <= 5
GROUP BY country
QUALIFY position <= 8
