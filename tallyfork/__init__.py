"""Finance jobs for restaurant delivery orders, written as Spark DataFrame transformations."""
