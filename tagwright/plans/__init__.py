"""Complete jobs. Each takes a session and the folder holding the input tables
and returns the result DataFrame; jobs that keep output also write it."""
