"""Readers and writers: input tables, monthly archives, versioned tables and keyed stores."""
