"""Column -> Column building blocks: business-day arithmetic, text cleaning and
dispatch-status predicates. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""
