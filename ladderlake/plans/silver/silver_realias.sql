-- builds on: cleaned_reports, alias_chain_resolve
SELECT year, coalesce(final_name, trim(raw_country, ' ')) AS country,
       place AS happiness_rank, score / 1000 AS happiness_score,
       f1 / 1000 AS gdp_per_capita, f2 / 1000 AS social_support, f3 / 1000 AS health,
       f4 / 1000 AS freedom, f5 / 1000 AS generosity, f6 / 1000 AS corruption
FROM cleaned_reports LEFT JOIN alias_chain_resolve ON alias_name = trim(raw_country, ' ')
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY year, country ORDER BY
        place, score DESC, f1 DESC, f2 DESC, f3 DESC, f4 DESC, f5 DESC, f6 DESC) = 1
