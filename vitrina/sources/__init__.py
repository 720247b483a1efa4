"""Table reads and atomic writes, so an interrupted job never publishes partial output."""
