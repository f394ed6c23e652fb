"""Writers for partitioned tables, CSV files and relational databases."""
