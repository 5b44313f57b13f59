"""Column-expression builders shared by the jobs (all evaluated inside the JVM)."""
