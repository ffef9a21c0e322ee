"""DataFrame-to-DataFrame operators: graph steps, ranking, reports, edge analytics,
crawl feed choices and the random-walk estimate."""
