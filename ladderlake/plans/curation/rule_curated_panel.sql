-- builds on: silver_panel, consistent_top, rank_movers
SELECT *, 'rules' AS selected_by
FROM silver_panel
WHERE country IN (SELECT country FROM consistent_top UNION SELECT country FROM rank_movers)
