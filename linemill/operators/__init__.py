"""DataFrame-to-DataFrame transforms: words, traffic, orders, lookups, file trees,
ordering, joins, sketches, graphs and models."""
