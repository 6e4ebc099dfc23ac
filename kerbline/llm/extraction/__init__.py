"""Main content extraction for web pages, using templates inferred per host."""
