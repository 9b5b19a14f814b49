SELECT * FROM loan_feed
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, delivery_id DESC) = 1
