"""Jobs that publish validated data to downstream systems."""
