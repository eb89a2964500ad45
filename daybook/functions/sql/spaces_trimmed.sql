trim($value, ' ')
