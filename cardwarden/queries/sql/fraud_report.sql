SELECT event_dt, passport, fio, phone, event_type, report_dt FROM passport_hits
UNION ALL SELECT event_dt, passport, fio, phone, event_type, report_dt FROM contract_hits
UNION ALL SELECT event_dt, passport, fio, phone, event_type, report_dt FROM guessing_hits
