-- The equipment rows of the order log, with a day that is null where the date is unreadable.
SELECT *,
       CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
FROM order_log
WHERE upper(rtrim(order_type)) = 'DMEPOS'
