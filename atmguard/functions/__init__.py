"""Column expressions shared by the operators: JSON field views, time and geometry."""
