-- builds on: merged_panel
SELECT year, country, place AS happiness_rank, score / 1000 AS happiness_score,
       f1 / 1000 AS gdp_per_capita, f2 / 1000 AS social_support, f3 / 1000 AS health,
       f4 / 1000 AS freedom, f5 / 1000 AS generosity, f6 / 1000 AS corruption, file_id
FROM merged_panel
