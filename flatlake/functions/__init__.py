"""Column expressions that return null for invalid input, whether or not ANSI mode is enabled."""
