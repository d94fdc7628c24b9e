"""Jobs over an order data folder: each reads the stored tables and returns a result."""
