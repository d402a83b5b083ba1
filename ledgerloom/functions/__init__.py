"""Column-expression helpers: strict text parsing, exact money, the business
calendar, card tokens and id inspection. All return JVM-side Spark Columns."""
