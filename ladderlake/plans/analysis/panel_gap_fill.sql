-- builds on: exact_panel
WITH calendar AS (
    SELECT country, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM exact_panel GROUP BY country
)
SELECT calendar.country, calendar.year,
       (earlier.score + coalesce((later.score - earlier.score) * (calendar.year - earlier.year)
                                 / nullif(later.year - earlier.year, 0), 0)) / 1000 AS happiness_score,
       earlier.year < calendar.year AS is_filled
FROM calendar
ASOF JOIN exact_panel AS earlier ON earlier.country = calendar.country AND earlier.year <= calendar.year
ASOF JOIN exact_panel AS later ON later.country = calendar.country AND later.year >= calendar.year
