SELECT txn_id, user_id, amount, currency, txn_time, amount / rate AS amount_in_usd,
       amount_in_usd * (SELECT rate FROM current_rates WHERE currency = 'INR') AS amount_in_inr,
       amount_in_usd * (SELECT rate FROM current_rates WHERE currency = 'EUR') AS amount_in_eur,
       amount_in_usd * (SELECT rate FROM current_rates WHERE currency = 'GBP') AS amount_in_gbp,
       amount_in_usd * (SELECT rate FROM current_rates WHERE currency = 'JPY') AS amount_in_jpy
FROM cleaned_transactions LEFT JOIN current_rates USING (currency)
