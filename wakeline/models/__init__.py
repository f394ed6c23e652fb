"""Models trained on vessel movement data."""
