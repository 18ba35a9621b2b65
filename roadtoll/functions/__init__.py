"""Column expressions. None of them runs Python per row."""
