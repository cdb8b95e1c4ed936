"""Table operators: each takes DataFrames and Columns and returns a DataFrame."""
