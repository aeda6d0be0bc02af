"""Table operators: each takes a DataFrame (plus parameters) and returns a DataFrame."""
