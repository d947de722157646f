-- One row per panel row and measure, in whole thousandths. The score has index 0, the factors 1 to 6.
-- builds on: exact_panel
SELECT year, country, place, unnest(range(7)) AS index,
       unnest(['happiness_score', 'gdp_per_capita', 'social_support', 'health', 'freedom', 'generosity', 'corruption'])
           AS measure,
       unnest([score, f1, f2, f3, f4, f5, f6]) AS amount
FROM exact_panel
