"""Column expressions, distribution functions, ranks and small linear algebra."""
