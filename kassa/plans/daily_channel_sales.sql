-- Revenue per date, store and sales channel; exact sums rounded half to even.
SELECT date, store_name AS store,
       CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
            WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END AS payment_type,
       CAST(round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS BIGINT) AS revenue
FROM txn_lines
GROUP BY ALL
