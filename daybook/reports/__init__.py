"""Reports that transform feeds and dimensions into result DataFrames."""
