"""Table access, page parsing on executors and CSV export."""
