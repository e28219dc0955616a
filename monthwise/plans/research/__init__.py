"""Research analyses outside the dashboard, covering the full history of every series."""
