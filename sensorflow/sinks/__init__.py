"""Writers: CSV text, message topics, hashes, search indexes and JDBC upserts."""
