"""SQL over stored tables: query execution, result pagination and saved reports."""
