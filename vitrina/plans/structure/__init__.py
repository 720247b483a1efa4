"""Each museum's organisational units, physical spaces and collections."""
