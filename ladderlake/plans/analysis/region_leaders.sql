-- builds on: regional_panel
SELECT region, year,
       row_number() OVER (PARTITION BY region, year ORDER BY place, score DESC, country)::INTEGER AS position,
       country, place AS happiness_rank, score / 1000 AS happiness_score
FROM regional_panel
QUALIFY position <= 3
