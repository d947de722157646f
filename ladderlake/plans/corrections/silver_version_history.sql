-- builds on: exact_panel, cleaned_deliveries
WITH entries AS (
    SELECT year, name AS country, place, score, file_id, arrived_at
    FROM cleaned_deliveries
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY place, score DESC) = 1
    UNION ALL
    SELECT year, country, place, score, NULL, NULL FROM exact_panel
), changes AS (
    SELECT *
    FROM entries
    QUALIFY [place, score] IS DISTINCT FROM
            lag([place, score]) OVER (PARTITION BY year, country ORDER BY arrived_at NULLS FIRST, file_id)
)
SELECT year, country, (row_number() OVER versions)::INTEGER AS version, place AS happiness_rank,
       score / 1000 AS happiness_score, file_id, arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY year, country ORDER BY arrived_at NULLS FIRST, file_id)
