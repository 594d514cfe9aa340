"""Load and maintain stored fact tables. All loads are idempotent and restartable."""
