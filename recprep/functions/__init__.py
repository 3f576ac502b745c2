"""Column-level building blocks: presence tests, strict casts, tag and text
normalisation, code tables and vector narrowing. Every function returns a
native Spark ``Column`` so it stays inside whole-stage code generation."""
