"""Table-level operators over sheets and catalogue tables."""
