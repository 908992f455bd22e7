SELECT * FROM terminal_snapshots QUALIFY batch_date = min(batch_date) OVER ()
