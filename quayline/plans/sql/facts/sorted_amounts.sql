SELECT currency, list_sort(list(amount_in_usd)) AS amounts FROM usd_transactions WHERE amount IS NOT NULL GROUP BY ALL
