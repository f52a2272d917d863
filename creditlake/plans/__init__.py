"""Jobs over a source root: each takes a session and a folder and returns a DataFrame."""
