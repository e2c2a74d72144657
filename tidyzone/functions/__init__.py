"""Column expressions that parse raw lake text into typed values without ever raising."""
