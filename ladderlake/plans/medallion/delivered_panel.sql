-- The best valid delivered row of each year and country, in whole thousandths.
-- builds on: cleaned_deliveries
SELECT year, name AS country, place, score, f1, f2, f3, f4, f5, f6
FROM cleaned_deliveries
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY year, name ORDER BY
        place, score DESC, f1 DESC, f2 DESC, f3 DESC, f4 DESC, f5 DESC, f6 DESC) = 1
