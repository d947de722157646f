-- The slope is first rounded far behind its sixth decimal, so that floating-point error cannot hide an exact half.
-- builds on: exact_panel
SELECT country, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year, min(place) AS best_rank,
       max(place) AS worst_rank, round(avg(score)) / 1000 AS avg_score,
       CASE WHEN count(*) > 1 THEN round(round(regr_slope(score, year - 2015) * 1000, 4)) / 1000000 END AS score_slope
FROM exact_panel
GROUP BY country
