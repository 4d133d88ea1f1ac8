"""Column expressions shared by the operators: time parsing, money and key text."""
