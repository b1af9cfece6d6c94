SELECT r.currency, raw_rows, raw_rows - as_written AS exact_copies, as_written - published_rows AS time_copies,
       published_rows, raw_amount, published_amount, published_usd
FROM (
    SELECT currency, count(*) AS raw_rows, count(DISTINCT (txn_id, user_id, amount, time_text)) AS as_written,
           sum(amount) AS raw_amount
    FROM typed_transactions GROUP BY ALL
) r
JOIN (
    SELECT currency, count(*) AS published_rows, sum(amount) AS published_amount, sum(amount_in_usd) AS published_usd
    FROM usd_transactions GROUP BY ALL
) p ON r.currency IS NOT DISTINCT FROM p.currency
