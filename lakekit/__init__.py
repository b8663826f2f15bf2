"""lakekit: lakehouse pipeline jobs written as Spark DataFrame plans."""
