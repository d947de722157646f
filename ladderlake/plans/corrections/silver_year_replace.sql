-- builds on: silver_panel, medallion_restart
SELECT * FROM silver_panel WHERE year <> 2019
UNION ALL
SELECT * FROM medallion_restart WHERE year = 2019
