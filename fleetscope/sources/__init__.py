"""Reading and writing of tables: raw samples, checked samples, model tables,
counter state, scoring results and exposition text."""
