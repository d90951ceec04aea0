"""Landing-table schemas, readers, CSV input and output, and result-table writers."""
