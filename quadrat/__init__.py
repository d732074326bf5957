"""quadrat: Spark DataFrame operators for underwater-video fish and seabed surveys.

The library merges annotation exports from many field campaigns, harmonises
taxon names and codes, computes peak abundance (MaxN) per deployment, builds
zero-filled count and length tables, summarises seabed habitat cover and
relief, places deployments in marine regions, and reports data-quality
findings as tables.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so the work is planned by
Catalyst and runs across a cluster.
"""

__version__ = "0.1.0"
