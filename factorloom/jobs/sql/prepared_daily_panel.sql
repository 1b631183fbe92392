-- Preparing the tables changes the plan and not the panel.
-- uses: daily_panel
SELECT * FROM daily_panel
