"""Expression builders that return Columns or SQL strings. Nothing here triggers a Spark job."""
