-- builds on: valid_picks, silver_panel
SELECT response_id, silver_panel.*, llm_model AS selected_by
FROM valid_picks JOIN silver_panel ON silver_panel.country = valid_picks.country
