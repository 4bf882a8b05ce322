"""Column functions shared by the jobs; all but the HTML helpers are built-in Spark expressions."""
