"""Reading and writing: input tables, the layered warehouse, landing CSV files, JDBC."""
