"""Jobs that profile sources, audit them and repair stored tables."""
