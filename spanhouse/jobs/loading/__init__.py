"""Jobs that create and reload facts, dimensions and the date dimension."""
