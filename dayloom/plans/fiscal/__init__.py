"""Reports by fiscal period."""
