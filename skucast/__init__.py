"""Spark-native weekly SKU demand forecasting.

The package turns order lines, stock metrics and landed store pages into
weekly base-demand forecasts per SKU.  Every step is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain and the work is
partitioned by SKU across the cluster.

Layout:

* ``sources``   - table schemas, readers for landed CSV/JSON-like inputs, and
                  table writers (whole-table replace, dated partitions, upsert).
* ``functions`` - column expressions shared by several operators.
* ``operators`` - the data work: cleaning, labels, inventory, series
                  preparation, forecasting, evaluation, demand outputs and
                  data-quality checks.
* ``plans``     - end-to-end jobs that read a source folder and compose the
                  operators (facts build, evaluation and production runs,
                  holdout sweeps, stock jobs).
* ``streaming`` - Structured Streaming jobs that keep daily sales and SKU
                  labels current while order lines arrive.
"""

from skucast.config import BusinessRules, ForecastSettings

__all__ = ["BusinessRules", "ForecastSettings"]
