"""Writers: lake zones, CSV reports and topic messages."""
