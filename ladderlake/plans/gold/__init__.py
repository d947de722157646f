"""Gold marts and shortlists of notable countries."""
