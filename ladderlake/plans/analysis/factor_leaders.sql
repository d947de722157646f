-- builds on: measure_values
SELECT year, measure AS factor, country, amount / 1000 AS value,
       rank() OVER (PARTITION BY year, measure ORDER BY amount DESC)::INTEGER AS factor_rank, place AS happiness_rank
FROM measure_values
WHERE index > 0 AND amount IS NOT NULL
QUALIFY factor_rank <= 10
