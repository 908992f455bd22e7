WITH expected AS (
    SELECT folder || '/' || feed || '_' || strftime(batch_date, '%d%m%Y') || ending AS object_key, feed, batch_date
    FROM (SELECT DISTINCT split_part(object_key, '/', 1) AS folder FROM landing_files WHERE object_key LIKE '%/%'),
         (VALUES ('transactions', '.txt'), ('terminals', '.xlsx'), ('passport_blacklist', '.xlsx'))
             AS feeds(feed, ending),
         (VALUES (DATE '2021-03-01'), (DATE '2021-03-02'), (DATE '2021-03-03')) AS days(batch_date)
)
SELECT object_key, feed, batch_date,
       CASE WHEN feed IS NULL THEN 'unexpected' WHEN file_bytes IS NULL THEN 'missing'
            WHEN octet_length(file_bytes) = 0 THEN 'empty' ELSE 'present' END AS status,
       octet_length(file_bytes) AS size_bytes, uploaded_at
FROM expected FULL JOIN landing_files USING (object_key)
