SELECT txn_time::DATE AS activity_date, user_id FROM typed_transactions
UNION
SELECT click_time::DATE, user_id FROM typed_clicks
