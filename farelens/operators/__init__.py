"""DataFrame-to-DataFrame operators behind the reports."""
