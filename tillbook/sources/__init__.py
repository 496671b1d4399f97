"""Reading and writing the warehouse's files: raw feeds, stages and tables."""
