"""Reading and writing the quote topic, CSV drop folders and stored tables."""
