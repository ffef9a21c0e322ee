"""Jobs over a folder of crawl tables, one function per job, and the file jobs."""
