cells[list_position(header, $value)]
