"""Jobs: each takes a session and the folder holding the extracts, and returns a DataFrame."""
