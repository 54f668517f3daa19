"""Table, topic and file readers and writers."""
