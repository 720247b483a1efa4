"""Jobs grouped by domain. Each takes a session and a folder of tables and returns a DataFrame."""
