"""Table sources and sinks: export directories, the warehouse, and relational databases."""
