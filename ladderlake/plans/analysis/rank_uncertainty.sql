-- builds on: cleaned_reports
WITH intervals AS (
    SELECT year, name AS country, min(least(score, low, score - 2 * error))::BIGINT AS low,
           max(greatest(score, high, score + 2 * error))::BIGINT AS high
    FROM cleaned_reports
    WHERE is_valid AND year <= 2017
    GROUP BY year, name
)
SELECT year, country, low / 1000 AS score_low, high / 1000 AS score_high,
       1 + (SELECT count(*) FROM intervals other WHERE other.year = own.year AND other.low > own.high) AS best_rank,
       (SELECT count(*) FROM intervals other WHERE other.year = own.year AND other.high >= own.low) AS worst_rank
FROM intervals own
