-- builds on: measure_values
SELECT year, a.measure AS measure_a, b.measure AS measure_b, count(a.amount + b.amount) AS n_rows,
       CASE WHEN regr_sxx(a.amount, b.amount) > 0 AND regr_syy(a.amount, b.amount) > 0
            THEN corr(a.amount, b.amount) END AS correlation
FROM measure_values AS a JOIN measure_values AS b USING (year, country)
WHERE a.index < b.index
GROUP BY ALL
