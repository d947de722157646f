"""End-to-end pipeline from delivered files through bronze and silver to the gold marts."""
