"""General data-quality operators over DataFrames, independent of the audit's literals."""
