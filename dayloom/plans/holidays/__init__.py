"""Holiday tagging for fact tables, and holiday effects on hours worked and demand."""
