"""Read-only views, reports and business questions over the warehouse."""
