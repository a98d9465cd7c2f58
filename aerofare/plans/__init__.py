"""End-to-end jobs. Each public job takes a session and a folder of tables and returns a DataFrame."""
