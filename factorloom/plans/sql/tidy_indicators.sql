-- The non-recurring gains and losses.
SELECT seq, stkcd AS stock_id, accper AS period_end,
       if(isnan(f020101), NULL, f020101) AS nonrecurring
FROM disclosed_indicators
