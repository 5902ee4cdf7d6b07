"""Models trained with Spark MLlib and applied as plain column expressions."""
