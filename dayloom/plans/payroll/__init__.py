"""Hours, pay, headcount and leave by pay period."""
