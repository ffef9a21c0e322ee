"""Link ranking on Apache Spark: parse crawl output, rank pages with the damped
random-surfer model, save and resume ranking state, and write ranking reports."""

__version__ = "0.1.0"
