-- builds on: raw_reports
WITH cells AS (
    SELECT year, column_name, text, true AS is_cell,
           CASE WHEN regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM raw_reports UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        happiness_rank, happiness_score, gdp_per_capita, social_support, health, freedom, generosity, corruption))
), wanted AS (
    SELECT range::INTEGER AS year,
           unnest(['happiness_rank', 'happiness_score', 'gdp_per_capita', 'social_support', 'health', 'freedom',
                   'generosity', 'corruption']) AS column_name
    FROM range(2015, 2020)
)
SELECT year, column_name, count(is_cell) - count(text) AS n_null, count(text) - count(number) AS n_unparsable,
       count(number) AS n_numbers, min(number) AS min_value, max(number) AS max_value
FROM wanted LEFT JOIN cells USING (year, column_name)
GROUP BY year, column_name
