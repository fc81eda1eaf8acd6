"""Reading and writing spatial layers through Spark data sources."""
