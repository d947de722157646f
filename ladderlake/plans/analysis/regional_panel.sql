-- The panel in whole thousandths, with each country's most often reported region.
-- builds on: cleaned_reports, exact_panel
WITH regions AS (
    SELECT name AS country, trim(region, ' ') AS chosen
    FROM cleaned_reports
    WHERE chosen <> ''
    GROUP BY name, chosen
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, chosen) = 1
)
SELECT exact_panel.*, coalesce(chosen, 'Unknown') AS region FROM exact_panel LEFT JOIN regions USING (country)
