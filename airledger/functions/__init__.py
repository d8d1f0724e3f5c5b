"""Column expressions and naming rules. Nothing in this package triggers a Spark job."""
