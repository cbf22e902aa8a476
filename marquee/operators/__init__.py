"""DataFrame -> DataFrame building blocks.  Each takes column names as arguments so the
catalogue rules in ``marquee.plans`` are plain compositions of them."""
