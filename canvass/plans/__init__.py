"""Ready-made reports and jobs over the response table."""
