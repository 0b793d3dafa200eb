SELECT * FROM me
