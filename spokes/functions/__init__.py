"""Column expressions shared by the operators: CSV fields, numbers, times."""
