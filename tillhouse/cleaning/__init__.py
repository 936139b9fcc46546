"""Transform export rows into clean fact lines, dimension members and rejects."""
