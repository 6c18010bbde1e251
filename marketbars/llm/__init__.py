"""Text corpus preparation for language model training. See this package's ``README.md``."""
