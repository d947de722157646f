-- builds on: exact_panel
SELECT year, country,
       CASE WHEN place <= 10 AND previous_rank <= 10 THEN 'stayed' WHEN place <= 10 THEN 'entered' ELSE 'left' END
           AS status,
       previous_rank, place AS happiness_rank
FROM exact_panel
FULL JOIN (SELECT year + 1 AS year, country, place AS previous_rank FROM exact_panel) USING (year, country)
WHERE year BETWEEN 2016 AND 2019 AND (place <= 10 OR previous_rank <= 10)
