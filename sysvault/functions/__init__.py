"""Column expressions shared by the operators (no DataFrame in, no DataFrame out)."""
