-- builds on: delivered_reports
SELECT * EXCLUDE (arrived_at) FROM delivered_reports
