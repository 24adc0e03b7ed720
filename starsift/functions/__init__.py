"""Column expressions. All of them use built-in Spark functions and support code generation."""
