SELECT * FROM contract_hits
