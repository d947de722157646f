-- builds on: cleaned_reports
SELECT year, name AS country, count(*) AS n_rows,
       count(DISTINCT (place, score, f1, f2, f3, f4, f5, f6)) AS n_versions,
       count(DISTINCT raw_country) AS n_spellings,
       min(place) AS min_rank, max(place) AS max_rank, min(score) / 1000 AS min_score, max(score) / 1000 AS max_score
FROM cleaned_reports
WHERE is_valid
GROUP BY year, name
HAVING count(*) > 1
