"""Column expressions for exact amounts, big integers, binary fields, prices, timestamps and pool keys."""
