"""Column expressions: CSV text, numbers, GNSS time, header binding, geodesy."""
