-- uses: checked_feed_records
SELECT record_id, order_id, source_file, broken_rules FROM checked_feed_records WHERE len(broken_rules) > 0
