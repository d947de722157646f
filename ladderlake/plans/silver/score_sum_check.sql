-- builds on: cleaned_reports
SELECT year, trim(raw_country, ' ') AS country, score / 1000 AS happiness_score, parts / 1000 AS sum_of_parts,
       (score - parts) / 1000 AS gap
FROM (SELECT *, f1 + f2 + f3 + f4 + f5 + f6 + rest AS parts FROM cleaned_reports WHERE is_valid)
WHERE abs(score - parts) > 10
