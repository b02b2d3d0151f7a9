"""Jobs that plan the crawl, serve crawl requests and audit the fetched pages."""
