-- builds on: exact_panel
SELECT country, year, place AS happiness_rank, score / 1000 AS happiness_score, lag(year) OVER history AS previous_year,
       lag(place) OVER history - place AS rank_change, (score - lag(score) OVER history) / 1000 AS score_change
FROM exact_panel
WINDOW history AS (PARTITION BY country ORDER BY year)
