-- builds on: silver_panel
SELECT year, country, happiness_score, happiness_rank,
       rank() OVER (PARTITION BY year ORDER BY happiness_score DESC) AS score_rank,
       happiness_rank - score_rank AS rank_gap
FROM silver_panel
