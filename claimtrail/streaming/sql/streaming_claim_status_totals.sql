-- uses: transaction_change_merge
SELECT location_key, upper(rtrim(line_status)) AS line_status, count(*) AS line_count,
       coalesce(sum(total_fee), 0)::DECIMAL(29, 4) AS total_fee,
       coalesce(sum(net_payments), 0)::DECIMAL(30, 2) AS net_payments
FROM transaction_change_merge
WHERE NOT is_deleted
GROUP BY 1, 2
