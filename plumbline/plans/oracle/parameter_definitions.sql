SELECT * FROM pdef
