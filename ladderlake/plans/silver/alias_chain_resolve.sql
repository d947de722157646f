-- Walks one step at a time, until a name is no alias, maps to itself or has been seen before.
WITH RECURSIVE walks(start, name, seen) AS (
    SELECT alias_name, alias_name, []::VARCHAR[] FROM country_aliases
    UNION ALL
    SELECT start, canonical_name, list_append(seen, name)
    FROM walks JOIN country_aliases ON alias_name = name
    WHERE canonical_name <> name AND NOT list_contains(seen, name)
)
SELECT start AS alias_name,
       CASE WHEN list_contains(seen, name) THEN list_min(seen[list_position(seen, name):]) ELSE name END AS final_name,
       CASE WHEN NOT list_contains(seen, name) THEN len(seen)::INTEGER END AS n_steps,
       list_contains(seen, name) AS in_loop
FROM walks
QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(seen) DESC) = 1
