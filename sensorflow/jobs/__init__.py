"""One function per job over a folder of input tables, with DuckDB reference SQL beside it."""
