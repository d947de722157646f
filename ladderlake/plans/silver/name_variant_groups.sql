-- builds on: exact_panel
WITH names AS (
    SELECT country, count(*) AS n_years,
           trim(regexp_replace(replace(lower(nfc_normalize(country)), '&', 'and'), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')
               AS fold
    FROM exact_panel
    GROUP BY country
)
SELECT country, first_value(country) OVER (PARTITION BY fold ORDER BY n_years DESC, country) AS suggested_name, n_years
FROM names
QUALIFY suggested_name <> country
