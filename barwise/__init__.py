"""barwise: daily price-series analytics on Spark.

The library turns raw per-ticker quote files and a warehouse panel of daily
bars into a repaired, indicator-enriched panel, fits three next-close
forecasters per ticker, scores them, and backtests a threshold trading
strategy -- every step as DataFrame operators that process all tickers in one
Spark job.

Layout:
    functions/  reusable column expressions and window specs
    sources/    table readers and the quote-file parser
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read tables from a directory and compose operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
