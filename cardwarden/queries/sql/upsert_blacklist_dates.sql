SELECT passport, arg_max(entry_date, batch_date) AS entry_date, min(batch_date) AS first_batch_date
FROM kept_entries GROUP BY passport
