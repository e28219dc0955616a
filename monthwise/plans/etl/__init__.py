"""ETL jobs that build the three monthly tables from the raw feeds, and load and export them."""
