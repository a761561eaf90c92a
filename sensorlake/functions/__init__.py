"""Column expressions shared by the operators: UTC time parts and JSON encoding."""
