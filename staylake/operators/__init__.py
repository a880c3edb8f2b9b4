"""DataFrame -> DataFrame building blocks: cleaning, ordered scans, versions, stays,
profiling, sketches and quality checks."""
