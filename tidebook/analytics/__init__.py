"""Reports over the typed event tables. Each takes a set of tables and returns a DataFrame."""
