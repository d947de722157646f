-- builds on: exact_panel
SELECT country, max(place) FILTER (year = 2015) AS rank_2015, max(place) FILTER (year = 2016) AS rank_2016,
       max(place) FILTER (year = 2017) AS rank_2017, max(place) FILTER (year = 2018) AS rank_2018,
       max(place) FILTER (year = 2019) AS rank_2019, rank_2015 - rank_2019 AS delta
FROM exact_panel
GROUP BY country
HAVING count(*) = (SELECT count(DISTINCT year) FROM exact_panel)
