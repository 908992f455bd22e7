"""A Spark data warehouse for card fraud: ingests feeds, stores history and facts, and builds fraud reports."""

__version__ = "0.1.0"
