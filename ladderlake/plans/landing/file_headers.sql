-- Each file's header fields, their lower-case safe names, and the source columns that its year calls for.
-- builds on: file_lines
SELECT file_id, arrived_at, year, fields AS header,
       list_transform(fields, lambda field:
           lower(regexp_replace(regexp_replace(field, '[ .]', '_', 'g'), '[(),]', '', 'g'))) AS names,
       CASE WHEN year <= 2016
            THEN ['country', 'happiness_rank', 'happiness_score', 'economy_gdp_per_capita', 'family',
                  'health_life_expectancy', 'freedom', 'generosity', 'trust_government_corruption']
            WHEN year = 2017
            THEN ['country', 'happiness_rank', 'happiness_score', 'economy__gdp_per_capita_', 'family',
                  'health__life_expectancy_', 'freedom', 'generosity', 'trust__government_corruption_']
            ELSE ['country_or_region', 'overall_rank', 'score', 'gdp_per_capita', 'social_support',
                  'healthy_life_expectancy', 'freedom_to_make_life_choices', 'generosity', 'perceptions_of_corruption']
       END AS sources
FROM file_lines
WHERE line_number = 1
