SELECT txn_id, t.user_id, amount, currency, txn_time, amount_in_usd, click_time, session_id, page_url, device, location
FROM usd_transactions t LEFT JOIN cleaned_clicks c
    ON t.user_id = c.user_id AND click_time >= txn_time - INTERVAL 30 MINUTE AND click_time <= txn_time
QUALIFY row_number() OVER (
    PARTITION BY txn_id, t.user_id, amount, currency, txn_time
    ORDER BY click_time DESC, page_url DESC, session_id DESC, device DESC, location DESC
) = 1
