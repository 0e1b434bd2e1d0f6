"""tallyframe: a Spark-native warehouse build for labelled card-payment extracts.

The library turns raw, text-celled transaction and identity extracts into one
checked, analysis-ready table, and profiles those extracts to choose the
narrowest safe column types.  Every job is a composition of DataFrame
operations on built-in Spark functions, so Catalyst prunes columns, pushes
work into the scans and plans every shuffle.

Sub-packages:

* ``sources``    raw extracts (Parquet text cells or CSV files) and typed scans
* ``functions``  column expressions: checked cell casts, time features, type ladder
* ``operators``  DataFrame-to-DataFrame building blocks (conform, assemble,
                 profile, narrowing, quality gates, key audits, analyses)
* ``plans``      whole jobs taking ``(spark, root)``: the warehouse build and
                 every report over it
"""

from tallyframe.spec import WarehouseSpec

__all__ = ["WarehouseSpec"]
