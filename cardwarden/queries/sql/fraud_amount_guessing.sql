SELECT * FROM guessing_hits
