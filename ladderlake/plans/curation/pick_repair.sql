-- builds on: pick_validation, exact_panel
SELECT pick, count(DISTINCT response_id) AS n_responses, known.country AS repaired_country
FROM pick_validation
LEFT JOIN country_aliases ON alias_name = trim(pick, ' ')
LEFT JOIN (SELECT DISTINCT country
FROM exact_panel) AS known
       ON known.country = coalesce(canonical_name, trim(pick, ' '))
WHERE NOT is_valid AND pick IS NOT NULL
GROUP BY pick, known.country
