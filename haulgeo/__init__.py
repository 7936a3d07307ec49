"""haulgeo: freight shipment geo-analytics as Spark DataFrame jobs.

The library cleans and profiles raw shipment exports, geocodes both ends of
each load, matches them to census places, groups them into density-based
territories, averages prices onto economic areas by overlap area and load
volume, and computes road distances for shipping lanes.

Layout:

* ``sources``   reading inputs under declared schemas; the versioned table store
* ``functions`` column expressions and small numeric kernels (money, text, sphere, plane)
* ``operators`` reusable DataFrame -> DataFrame operators (cleaning, spatial joins,
                connected components, Voronoi cells, overlay, routing)
* ``plans``     end-to-end jobs of the form ``job(spark, source_dir) -> DataFrame``
* ``streaming`` incremental and Structured Streaming versions of the cleaning jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
