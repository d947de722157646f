-- builds on: silver_panel
SELECT * FROM silver_panel
