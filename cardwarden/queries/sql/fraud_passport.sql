SELECT * FROM passport_hits
