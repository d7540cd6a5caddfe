"""marshcount: wetland bird-survey analytics on Spark.

Cleans citizen-science checklist exports, assigns each checklist to wetland
polygons and their buffers with a grid-indexed spatial join, and reports
sampling effort, guild richness and abundance and focal-species frequency
and abundance for every well-sampled wetland site.  Every step is a lazy
DataFrame-to-DataFrame operator, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
