"""DataFrame-to-DataFrame operators: lines, orders, summaries and reports."""
