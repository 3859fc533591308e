"""atmguard: Spark jobs that find ATM withdrawals on one account made at different places
within minutes of each other, from raw topic messages or an archive of transactions."""

__version__ = "0.1.0"
