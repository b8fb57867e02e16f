"""Column expressions. None of them triggers a Spark job."""
