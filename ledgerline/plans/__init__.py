"""The reports, each a function of a :class:`ledgerline.sources.star.Star`."""
