"""The named analyses, each a function of (spark, data_root) returning a DataFrame."""
