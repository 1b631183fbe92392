-- All trade rows under readable names.
SELECT stkcd AS stock_id, trddt AS trade_date,
       if(isnan(clsprc), NULL, clsprc) AS close,
       if(isnan(dnvaltrd), NULL, dnvaltrd) AS traded_value,
       if(isnan(dsmvosd), NULL, dsmvosd) AS float_cap_k,
       if(isnan(dsmvtll), NULL, dsmvtll) AS total_cap_k,
       if(isnan(dretwd), NULL, dretwd) AS ret,
       markettype AS market_type, trdsta AS trade_status, received_at
FROM daily_trades
