"""The daily refresh: streaming stages from topic messages to the gold view."""
