"""Column expressions: pure, JVM-side building blocks shared by operators and jobs."""
