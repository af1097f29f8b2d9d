WITH deciding AS (
    SELECT * FROM transaction_changes
    WHERE change_type IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_seq DESC) = 1
)
SELECT *, false AS is_deleted, NULL::BIGINT AS last_change_seq
FROM fact_transactions ANTI JOIN deciding USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_seq, change_type, changed_ts, received_ts), false AS is_deleted, change_seq AS last_change_seq
FROM deciding WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT transaction_id, true AS is_deleted, change_seq AS last_change_seq
FROM deciding WHERE change_type = 'D'
