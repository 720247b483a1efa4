"""Table definitions: columns, types and validation rules."""
