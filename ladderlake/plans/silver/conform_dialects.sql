-- builds on: raw_reports
SELECT * EXCLUDE (region, residual, score_error, score_low, score_high) FROM raw_reports
