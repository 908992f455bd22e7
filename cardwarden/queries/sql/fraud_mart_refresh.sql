SELECT regexp_replace(
           md5(array_to_string([length(part) || ':' || part FOR part IN [report_dt::VARCHAR, event_type, id, id]], '')),
           '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS report_id,
       transaction_date AS event_dt, passport_num AS passport, fio, phone, event_type, report_dt
FROM (SELECT *, transaction_id::VARCHAR AS id, 'Недействующий договор' AS event_type FROM (
    SELECT *, DATE '2021-02-25' AS report_dt FROM held_operations WHERE batch_date <= DATE '2021-02-19'
    UNION ALL SELECT *, DATE '2021-03-01' FROM held_operations))
WHERE valid_to < report_dt
