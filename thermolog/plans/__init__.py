"""Complete jobs over a folder of tables; each returns a lazy DataFrame."""
