"""Column expressions for feed fields, labels, mergeable metrics and date arithmetic."""
