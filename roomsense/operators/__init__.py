"""DataFrame -> DataFrame operators. Each works on batch and streaming input
unless its docstring says it ranks or aggregates over whole tables."""
