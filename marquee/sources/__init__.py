"""Reading and writing: staged tables, landed files, published Parquet datasets and JDBC."""
