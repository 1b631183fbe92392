-- The reports that are complete after imputation over the stock's whole history.
-- uses: imputed_histories
SELECT * EXCLUDE (cutoff, announce_date) FROM imputed_histories WHERE cutoff IS NULL
