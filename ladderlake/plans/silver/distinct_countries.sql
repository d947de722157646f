-- builds on: exact_panel
SELECT DISTINCT country FROM exact_panel
