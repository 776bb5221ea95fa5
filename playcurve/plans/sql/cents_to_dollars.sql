-- Each staged price in dollars.
SELECT load_seq, appid, price, (price * 0.01)::DECIMAL(10, 2) AS price_usd FROM app_details
