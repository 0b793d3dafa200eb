SELECT * FROM fcopies
