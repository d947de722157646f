-- builds on: measure_values
WITH changes AS (
    SELECT country, index, measure, earlier.place - later.place AS delta, later.amount - earlier.amount AS change
    FROM measure_values AS earlier JOIN measure_values AS later USING (country, index, measure)
    WHERE earlier.year = 2015 AND later.year = 2019
), strongest AS (
    SELECT country, measure AS driver, change / 1000 AS driver_change
    FROM changes
    WHERE index > 0 AND change IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY abs(change) DESC, index) = 1
)
SELECT country, delta, change / 1000 AS score_change, driver, driver_change
FROM changes LEFT JOIN strongest USING (country)
WHERE index = 0
