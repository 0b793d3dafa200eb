SELECT * FROM pf
