-- Each report's previous and year-ago amounts.
-- uses: history_lags
SELECT * EXCLUDE (cutoff) FROM history_lags WHERE cutoff IS NULL
