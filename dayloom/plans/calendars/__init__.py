"""Build, store, correct and audit date dimensions."""
