-- builds on: valid_picks, exact_panel
WITH scores AS (
    SELECT response_id, country, round(avg(score)) / 1000 AS avg_score
    FROM valid_picks JOIN exact_panel USING (country)
    GROUP BY response_id, country
)
SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY avg_score DESC, country)::INTEGER AS position,
       country, avg_score
FROM scores
QUALIFY position <= 10
