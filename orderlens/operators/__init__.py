"""General-purpose DataFrame operators that Spark lacks or whose built-in versions can't handle skewed keys."""
