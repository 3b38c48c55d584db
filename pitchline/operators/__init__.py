"""DataFrame-to-DataFrame operators: loading, quality, warehouse, gaps, linkage and reports."""
