-- Every delivered row with its canonical name and its numbers; the score and the factors in whole thousandths.
-- builds on: delivered_reports
SELECT year, file_id, arrived_at,
       coalesce(canonical_name, trim(country, ' ')) AS name,
       try_cast(trunc(try_cast(numbers[1] AS DECIMAL(38, 24))) AS INTEGER) AS place,
       amounts[2] AS score, amounts[3] AS f1, amounts[4] AS f2, amounts[5] AS f3,
       amounts[6] AS f4, amounts[7] AS f5, amounts[8] AS f6,
       coalesce(name IS NOT NULL AND score IS NOT NULL AND place >= 1, false) AS is_valid
FROM (
    SELECT *,
           list_transform(
               [happiness_rank, happiness_score, gdp_per_capita, social_support, health, freedom, generosity,
                corruption],
               lambda text: CASE WHEN regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                                 THEN text END) AS numbers,
           list_transform(numbers, lambda text: (try_cast(text AS DECIMAL(30, 3)) * 1000)::HUGEINT) AS amounts
    FROM delivered_reports
) LEFT JOIN country_aliases ON alias_name = trim(country, ' ')
