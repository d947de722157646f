"""Silver layer: the cleaned panel, rejected rows and country name maintenance."""
