SELECT * FROM freg
