SELECT line_no, guid, name FROM reg
