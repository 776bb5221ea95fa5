"""Column expressions for cleaning and labelling. All of them run inside the JVM."""
