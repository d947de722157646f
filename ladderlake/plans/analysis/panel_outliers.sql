-- builds on: measure_values
WITH fences AS (
    SELECT year, measure, quantile_disc(amount, 0.25) AS q1, quantile_disc(amount, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM measure_values
    GROUP BY year, measure
)
SELECT year, country, measure, amount / 1000 AS value, low / 1000 AS low_fence, high / 1000 AS high_fence
FROM measure_values JOIN fences USING (year, measure)
WHERE amount NOT BETWEEN low AND high
