-- The panel with the newest delivered row of each year and country in place of its own, in whole thousandths.
-- builds on: exact_panel, cleaned_deliveries
WITH winners AS (
    SELECT year, name AS country, place, score, f1, f2, f3, f4, f5, f6, file_id
    FROM cleaned_deliveries
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY year, name ORDER BY arrived_at DESC, file_id DESC,
        place, score DESC, f1 DESC, f2 DESC, f3 DESC, f4 DESC, f5 DESC, f6 DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM exact_panel ANTI JOIN winners USING (year, country)
