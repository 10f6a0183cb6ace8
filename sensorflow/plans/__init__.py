"""Plan building blocks: the chunked ordered scan and table/SQL views."""
