"""Generic DataFrame operators that take column names as parameters and work on any table."""
