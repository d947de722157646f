-- builds on: rank_recompute
WITH deciles AS (
    SELECT year, country, (1 + 10 * (score_rank - 1) // count(*) OVER (PARTITION BY year))::INTEGER AS decile
    FROM rank_recompute
)
SELECT coalesce(earlier.decile, 0) AS decile_2015, coalesce(later.decile, 0) AS decile_2019, count(*) AS n_countries
FROM (FROM deciles WHERE year = 2015) AS earlier FULL JOIN (FROM deciles WHERE year = 2019) AS later USING (country)
GROUP BY ALL
