"""Column expressions for the feeds' text formats, using only built-in Spark functions."""
