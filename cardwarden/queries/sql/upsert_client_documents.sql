WITH stored AS (SELECT * FROM kept_clients WHERE batch_date = DATE '2021-02-15'),
     incoming AS (SELECT * FROM kept_clients WHERE batch_date = DATE '2021-03-01')
SELECT client_id, s.last_name, s.first_name, s.patronymic, s.date_of_birth, i.passport_num, i.passport_valid_to,
       i.phone,
       IF(s.passport_num IS DISTINCT FROM i.passport_num OR s.passport_valid_to IS DISTINCT FROM i.passport_valid_to
          OR s.phone IS DISTINCT FROM i.phone, 'updated', 'unchanged') AS outcome
FROM stored s JOIN incoming i USING (client_id)
UNION ALL
SELECT * EXCLUDE (row_id, batch_date, create_dt, update_dt), 'unchanged'
FROM stored ANTI JOIN incoming USING (client_id)
UNION ALL
SELECT * EXCLUDE (row_id, batch_date, create_dt, update_dt), 'inserted' FROM incoming ANTI JOIN stored USING (client_id)
