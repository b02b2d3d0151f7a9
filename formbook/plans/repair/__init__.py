"""Jobs that recover data misparsed by positional extraction on pages with a nonstandard layout."""
