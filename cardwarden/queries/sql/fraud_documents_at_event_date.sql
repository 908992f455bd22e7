SELECT transaction_id, transaction_date AS event_dt, client_id,
       (blacklist_date <= transaction_day) IS TRUE AS passport_listed,
       (passport_valid_to < transaction_day) IS TRUE AS passport_expired,
       (valid_to < transaction_day) IS TRUE AS contract_expired
FROM operations_on_the_day LEFT JOIN listed USING (passport_num)
WHERE has_holder AND (passport_listed OR passport_expired OR contract_expired)
