"""Where results go: CSV reports and archives, topics, the search index."""
