SELECT * FROM nv
