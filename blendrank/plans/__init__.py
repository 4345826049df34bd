"""Football data pipelines, each implemented as a function from DataFrames to a DataFrame."""
