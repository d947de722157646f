"""Apply late-arriving and corrected deliveries to the stored panel and marts."""
