-- By way of text, which gives the nearest double.
$value::VARCHAR::DOUBLE
