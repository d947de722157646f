-- builds on: cleaned_reports
SELECT year, raw_country, raw_rank, raw_score,
       CASE WHEN name IS NULL THEN 'no_country' WHEN score IS NULL THEN 'no_score'
            WHEN place IS NULL THEN 'no_rank' ELSE 'rank_below_1' END AS reason
FROM cleaned_reports
WHERE NOT is_valid
