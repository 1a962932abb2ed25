"""Jobs that validate and flatten crawler output and plan the next crawl."""
